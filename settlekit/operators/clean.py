"""Trade cleaning: calendar join, dedupe, fills, USD conversion and enrichment.

``clean_trades`` is the shared input of every KPI table. Its order of steps is
fixed: keep trades on calendar dates, keep the first delivery of each id, fill
reasons and numeric gaps, gate on FX coverage, convert to USD, then derive
profit, delay, outcome flags and the month label.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.joins import MAX_BROADCAST_BYTES, estimated_bytes, sized_broadcast
from settlekit.functions.numeric import count_if, rint_places
from settlekit.functions.stats import count_aggs, exact_medians
from settlekit.schemas import NUMERIC_COLUMNS, TRADES
from settlekit.sources.staging import stage

log = logging.getLogger(__name__)

CLEAN_COLUMNS = [
    "transaction_id", "trade_date", "settlement_date", "asset_class", "counterparty_id",
    "region", "currency", "trade_value", "revenue", "operational_cost", "processing_time",
    "status", "failure_reason", "sla_met", "employee_id", "fiscal_quarter", "fiscal_year",
    "fx_rate", "trade_value_usd", "revenue_usd", "operational_cost_usd", "profit_usd",
    "settlement_delay_days", "is_failed", "is_sla_met", "year_month",
]


class UnknownCurrencyError(ValueError):
    """Raised when trades carry a currency that has no USD rate."""


def first_by(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Per ``key``, the row that is smallest by ``order_cols`` (ascending, nulls
    last), all columns kept.

    A ``min`` over a struct of the ordering keys followed by the other columns: the
    aggregate is combined map-side, so any number of copies of one key shrink to one row
    per input partition before the shuffle and no task receives a hot key's rows.
    """
    picked = df.groupBy(key).agg(F.min(ordered_row(df, key, order_cols)).alias("__row"))
    return picked.select(*[F.col(c) if c == key else F.col("__row").getField(c)["v"].alias(c) for c in df.columns])


def ordered_row(df: DataFrame, key: str, order_cols: list[str]) -> Column:
    """The row without ``key`` as a struct that sorts by ``order_cols``, nulls last; each
    column is a field of its own name that holds its value as ``v``."""
    rest = [c for c in df.columns if c != key and c not in order_cols]
    return F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in order_cols + rest])


def delivery_order(df: DataFrame, arrival_col: str = "loaded_at") -> list[str]:
    """Columns that order the deliveries of one trade: arrival, then the others in table order."""
    rest = [f.name for f in TRADES.fields if f.name not in ("transaction_id", arrival_col)]
    return [c for c in [arrival_col, *rest] if c in df.columns]


def first_deliveries(df: DataFrame, arrival_col: str = "loaded_at") -> DataFrame:
    """Per transaction_id, the first delivery: earliest arrival, then the other
    trade columns in table order, ascending with nulls last."""
    return first_by(df, "transaction_id", delivery_order(df, arrival_col))


def trade_restatements(trades: DataFrame) -> DataFrame:
    """Trades whose last delivery differs from the first, the one the KPIs use, in more
    than its arrival time: what changed, and by how much in revenue."""
    row = ordered_row(trades, "transaction_id", delivery_order(trades))
    ends = trades.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min(row).alias("first"), F.max(row).alias("last")).where("deliveries > 1")

    def of(end: str, column: str) -> Column:
        return F.col(end).getField(column)["v"]

    names = [f.name for f in TRADES.fields if f.name not in ("transaction_id", "loaded_at")]
    changed = F.concat_ws(",", *[F.when(~of("first", c).eqNullSafe(of("last", c)), F.lit(c)) for c in names])
    return ends.select(
        "transaction_id", "deliveries", changed.alias("changed_columns"),
        of("first", "status").alias("first_status"), of("last", "status").alias("last_status"),
        of("first", "revenue").alias("first_revenue"), of("last", "revenue").alias("last_revenue"),
        F.when(of("first", "currency") == of("last", "currency"), of("last", "revenue") - of("first", "revenue"))
        .cast("decimal(19,2)").alias("revenue_change"),
        of("last", "loaded_at").alias("restated_at"),
    ).where("changed_columns != ''")


# Hashes of repeated ids broadcast to split unique rows from repeated ones; above this
# the first-delivery pick runs over all rows instead.
MAX_BROADCAST_IDS = 4_000_000


def dedupe_trades(df: DataFrame, arrival_col: str = "loaded_at",
                  max_broadcast_ids: int = MAX_BROADCAST_IDS, ids_bound: DataFrame | None = None) -> DataFrame:
    """One row per transaction_id: its first delivery by arrival, fixed tie-break.

    Ids are first counted with a hash aggregate (only the id column is shuffled,
    combined map-side). When the input's id column is small by the planner's
    estimate, or a count shows at most ``max_broadcast_ids`` repeated ids, the
    hashes of that set are broadcast: rows of other ids pass through an anti join
    without any shuffle of full rows, and only rows of repeated ids (with NULL ids,
    one group, and those that share a hash) go through the map-side combined pick of
    ``first_by``. With more
    repeated ids than that, ``first_by`` runs over all rows in one shuffle.
    Either way the copies of a hot id are combined before they meet in a task.
    ``ids_bound`` is a frame whose ids include all of ``df``'s (for example the
    table before a filtering join), used for the size estimate.
    """
    tid = F.col("transaction_id")
    repeated = (
        df.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("__n"))
        .where((F.col("__n") > 1) & tid.isNotNull())
        .select(F.xxhash64("transaction_id").alias("__id"))
    )
    ids_size = estimated_bytes((ids_bound if ids_bound is not None else df).select("transaction_id"))
    if ids_size is not None and ids_size <= MAX_BROADCAST_BYTES:
        # The whole id column is small, so the planner broadcasts the repeated set itself.
        rep = repeated
    else:
        # Too big to bound by estimate: count the repeated ids before broadcasting them.
        repeated = stage(repeated, "repeated-ids")
        if repeated.limit(max_broadcast_ids + 1).count() > max_broadcast_ids:
            return first_deliveries(df, arrival_col)
        rep = F.broadcast(repeated)
    hashed = df.where(tid.isNotNull()).withColumn("__id", F.xxhash64("transaction_id"))
    once = hashed.join(rep, "__id", "left_anti").drop("__id")
    many = hashed.join(rep, "__id", "left_semi").drop("__id").unionByName(df.where(tid.isNull()))
    return once.unionByName(first_deliveries(many, arrival_col))


def without_ids(df: DataFrame, ids: DataFrame, max_broadcast_ids: int = 1_000_000) -> DataFrame:
    """The rows of ``df`` whose transaction_id is not in ``ids``.

    Only ids are shuffled to find the common ones; the rows are shuffled if more than
    ``max_broadcast_ids`` are.
    """
    own = df.select("transaction_id")
    common = stage(own.join(ids.select("transaction_id"), "transaction_id", "left_semi").distinct(), "common-ids")
    few = common.limit(max_broadcast_ids + 1).count() <= max_broadcast_ids
    return df.join(F.broadcast(common) if few else common, "transaction_id", "left_anti")


def on_calendar(trades: DataFrame, cal: DataFrame) -> DataFrame:
    """Trades whose trade_date is a calendar date, with fiscal quarter and year."""
    fiscal = sized_broadcast(cal.select("cal_date", "fiscal_quarter", "fiscal_year"))
    return trades.join(fiscal, trades["trade_date"] == fiscal["cal_date"], "inner").drop("cal_date")


def fill_failure_reason(df: DataFrame) -> DataFrame:
    """A NULL failure reason becomes 'N/A' whatever the status; '' stays."""
    return df.withColumn("failure_reason", F.coalesce("failure_reason", F.lit("N/A")))


def numeric_medians(df: DataFrame, cols: list[str] = NUMERIC_COLUMNS,
                    counts=None) -> dict[str, tuple[int, float | None]]:
    """(null count, exact median) per numeric column; runs aggregate jobs."""
    return exact_medians(df, cols, counts=counts)


def impute_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Cast the numeric columns to double and fill NULLs with the given medians."""
    out = df
    for c, m in medians.items():
        filled = F.col(c).cast("double")
        if m is not None:
            filled = F.coalesce(filled, F.lit(float(m)))
        out = out.withColumn(c, filled)
    return out


def unknown_currencies(trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct trade currencies (exact text, NULL included) with no USD rate."""
    counts = trades.groupBy("currency").agg(F.count(F.lit(1)).alias("trade_count"))
    known = rates.select("currency")
    return counts.join(known, counts["currency"] == known["currency"], "left_anti")


def require_known_currencies(trades: DataFrame, rates: DataFrame) -> None:
    """Fail with the offending currencies when any trade cannot be converted."""
    bad = unknown_currencies(trades, rates).limit(21).collect()
    if bad:
        names = ", ".join(repr(r["currency"]) for r in bad[:20])
        raise UnknownCurrencyError(f"Missing FX rate for currencies: {names}")


def gate_and_count(kept: DataFrame, rates: DataFrame, cols: list[str] = NUMERIC_COLUMNS):
    """One pass over ``kept``: fail on currencies without a rate, else return
    the non-null and null counts of ``cols`` (input to the median step)."""
    r = sized_broadcast(rates.select("currency", F.lit(True).alias("__known")).distinct())
    row = kept.join(r, "currency", "left").agg(
        count_if(F.col("__known").isNull()).alias("__unknown"), F.count(F.lit(1)).alias("__rows"),
        *count_aggs(cols)
    ).first()
    if row["__unknown"]:
        require_known_currencies(kept, rates)
    return row


def convert_to_usd(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add fx_rate and the three USD amounts, each rounded half to even per row.

    A left join, so an unknown currency gives a NULL rate instead of losing the
    trade; callers gate with ``require_known_currencies`` first.
    """
    r = sized_broadcast(rates.select("currency", "fx_rate"))
    out = df.join(r, "currency", "left")
    for c in ("trade_value", "revenue", "operational_cost"):
        out = out.withColumn(f"{c}_usd", rint_places(F.col(c) * F.col("fx_rate"), 2))
    return out


def standardize_dates(df: DataFrame, cols: tuple[str, ...] = ("trade_date", "settlement_date"),
                      fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Parse text dates; under ANSI mode a value that is not a real date fails the job."""
    out = df
    for c in cols:
        if dict(df.dtypes)[c] == "string":
            out = out.withColumn(c, F.to_date(F.col(c), fmt))
    return out


def add_profit(df: DataFrame) -> DataFrame:
    """profit_usd: rounded USD revenue minus rounded USD cost, rounded to cents."""
    return df.withColumn("profit_usd", rint_places(F.col("revenue_usd") - F.col("operational_cost_usd"), 2))


def add_settlement_delay(df: DataFrame) -> DataFrame:
    """settlement_delay_days: calendar days from trade to settlement."""
    return df.withColumn("settlement_delay_days", F.datediff("settlement_date", "trade_date"))


def add_outcome_flags(df: DataFrame) -> DataFrame:
    """0/1 is_failed (status exactly 'Failed') and is_sla_met (the stored flag)."""
    return df.withColumn("is_failed", (F.col("status") == F.lit("Failed")).cast("int")).withColumn(
        "is_sla_met", F.col("sla_met").cast("int")
    )


def add_year_month(df: DataFrame) -> DataFrame:
    """year_month: yyyy-MM of the trade date (sorts as text in time order)."""
    return df.withColumn("year_month", F.date_format("trade_date", "yyyy-MM"))


def add_enrichment(df: DataFrame) -> DataFrame:
    """Profit, settlement delay, 0/1 outcome flags and the trade month."""
    return (
        df.transform(add_profit).transform(add_settlement_delay).transform(add_outcome_flags)
        .transform(add_year_month)
    )


@dataclass
class CleaningStats:
    medians: dict[str, tuple[int, float | None]]
    rows_out: int | None = None
    rows_in: int | None = None

    @property
    def missing_numeric_cells(self) -> int:
        return sum(z for z, _ in self.medians.values())

    def summary(self) -> str:
        fills = ", ".join(f"{c} {z} with {m}" for c, (z, m) in self.medians.items() if z)
        came = "" if self.rows_in is None else (
            f"{self.rows_in} rows in, removed {self.rows_in - self.rows_out} duplicate rows, ")
        return (f"Cleaning: {came}{self.rows_out} rows out; filled {self.missing_numeric_cells} missing "
                f"numeric cells with exact medians ({fills or 'none'})")


def kept_trades(trades: DataFrame, cal: DataFrame) -> DataFrame:
    """Calendar-dated trades, one row per id: the rows cleaning works on."""
    return dedupe_trades(on_calendar(trades, cal), ids_bound=trades)


def clean_trades(trades: DataFrame, cal: DataFrame, rates: DataFrame,
                 kept: DataFrame | None = None) -> tuple[DataFrame, CleaningStats]:
    """Cleaned trades (26 columns) and the fill statistics.

    Runs the currency gate and the median jobs eagerly; the returned DataFrame
    is lazy. Pass ``kept`` (e.g. a staged ``kept_trades``) to reuse it.
    """
    kept = kept if kept is not None else kept_trades(trades, cal)
    counts = gate_and_count(kept, rates)
    medians = numeric_medians(kept, counts=counts)
    stats = CleaningStats(medians, rows_out=counts["__rows"])
    log.info("Filling %d missing numeric cells with exact medians", stats.missing_numeric_cells)
    out = fill_failure_reason(kept)
    out = impute_medians(out, {c: m for c, (_, m) in medians.items()})
    out = add_enrichment(convert_to_usd(out, rates))
    return out.select(*CLEAN_COLUMNS), stats


def cleaning_report(trades: DataFrame, cal: DataFrame) -> DataFrame:
    """One row: rows_in, duplicates_removed, missing_numeric_cells, rows_out."""
    dated = on_calendar(trades, cal)
    kept = dedupe_trades(dated, ids_bound=trades)
    none = F.lit(None).cast("long")
    rows_in = dated.agg(F.count(F.lit(1)).alias("rows_in"), none.alias("rows_out"), none.alias("missing"))
    after = kept.agg(
        none.alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        sum(count_if(F.col(c).isNull()) for c in NUMERIC_COLUMNS).cast("long").alias("missing"),
    )
    both = rows_in.unionByName(after).agg(*[F.max(c).alias(c) for c in ("rows_in", "rows_out", "missing")])
    return both.select(
        "rows_in",
        (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"),
        F.col("missing").alias("missing_numeric_cells"),
        "rows_out",
    )


def impute_report(trades: DataFrame) -> DataFrame:
    """Per numeric column: null cells and the exact median used to fill them,
    over trades reduced to their first delivery."""
    kept = dedupe_trades(trades)
    medians = numeric_medians(kept)
    rows = [(c, int(z), None if m is None else float(m)) for c, (z, m) in medians.items()]
    spark = trades.sparkSession
    return spark.createDataFrame(rows, "column_name string, null_count bigint, median double")


# Reference SQL (DuckDB) for what the cleaning operators return; the tests
# compare the operators with it over the same tables.
_ORDER = ", ".join(
    ["loaded_at ASC NULLS LAST"]
    + [f"{f.name} ASC NULLS LAST" for f in TRADES.fields if f.name not in ("transaction_id", "loaded_at")]
)
_FIRST_DELIVERY = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY transaction_id ORDER BY {_ORDER}) AS rn FROM {{src}}) WHERE rn = 1"
)

DEDUPE_TRADES_SQL = _FIRST_DELIVERY.format(src="trades")

KEPT_TRADES_SQL = _FIRST_DELIVERY.format(
    src="(SELECT t.*, c.fiscal_quarter, c.fiscal_year FROM trades t "
    "JOIN trade_calendar c ON c.cal_date = t.trade_date)"
)

CLEAN_TRADES_SQL = f"""
WITH kept AS ({KEPT_TRADES_SQL}),
med AS (
  SELECT median(trade_value::DOUBLE) AS m_tv, median(revenue::DOUBLE) AS m_rv,
         median(operational_cost::DOUBLE) AS m_oc, median(processing_time::DOUBLE) AS m_pt
  FROM kept
),
filled AS (
  SELECT k.transaction_id, k.trade_date, k.settlement_date, k.asset_class, k.counterparty_id,
         k.region, k.currency,
         coalesce(k.trade_value::DOUBLE, m.m_tv) AS trade_value,
         coalesce(k.revenue::DOUBLE, m.m_rv) AS revenue,
         coalesce(k.operational_cost::DOUBLE, m.m_oc) AS operational_cost,
         coalesce(k.processing_time::DOUBLE, m.m_pt) AS processing_time,
         k.status, coalesce(k.failure_reason, 'N/A') AS failure_reason, k.sla_met, k.employee_id,
         k.fiscal_quarter, k.fiscal_year, f.fx_rate
  FROM kept k CROSS JOIN med m LEFT JOIN fx_rates f ON f.currency = k.currency
),
usd AS (
  SELECT *, round_even(trade_value * fx_rate * 100, 0) / 100 AS trade_value_usd,
         round_even(revenue * fx_rate * 100, 0) / 100 AS revenue_usd,
         round_even(operational_cost * fx_rate * 100, 0) / 100 AS operational_cost_usd
  FROM filled
)
SELECT transaction_id, trade_date, settlement_date, asset_class, counterparty_id, region, currency,
       trade_value, revenue, operational_cost, processing_time, status, failure_reason, sla_met,
       employee_id, fiscal_quarter, fiscal_year, fx_rate, trade_value_usd, revenue_usd,
       operational_cost_usd,
       round_even((revenue_usd - operational_cost_usd) * 100, 0) / 100 AS profit_usd,
       (settlement_date - trade_date)::INTEGER AS settlement_delay_days,
       (status = 'Failed')::INTEGER AS is_failed, sla_met::INTEGER AS is_sla_met,
       strftime(trade_date, '%Y-%m') AS year_month
FROM usd
"""

CLEANING_REPORT_SQL = f"""
WITH dated AS (SELECT t.* FROM trades t JOIN trade_calendar c ON c.cal_date = t.trade_date),
kept AS ({KEPT_TRADES_SQL})
SELECT (SELECT count(*) FROM dated)::BIGINT AS rows_in,
       ((SELECT count(*) FROM dated) - (SELECT count(*) FROM kept))::BIGINT AS duplicates_removed,
       (SELECT count(*) FILTER (WHERE trade_value IS NULL) + count(*) FILTER (WHERE revenue IS NULL)
             + count(*) FILTER (WHERE operational_cost IS NULL)
             + count(*) FILTER (WHERE processing_time IS NULL) FROM kept)::BIGINT
         AS missing_numeric_cells,
       (SELECT count(*) FROM kept)::BIGINT AS rows_out
"""

IMPUTE_MEDIANS_SQL = f"""
WITH kept AS ({DEDUPE_TRADES_SQL})
SELECT 'trade_value' AS column_name, count(*) FILTER (WHERE trade_value IS NULL)::BIGINT AS null_count,
       median(trade_value::DOUBLE) AS median FROM kept
UNION ALL SELECT 'revenue', count(*) FILTER (WHERE revenue IS NULL), median(revenue::DOUBLE) FROM kept
UNION ALL SELECT 'operational_cost', count(*) FILTER (WHERE operational_cost IS NULL),
       median(operational_cost::DOUBLE) FROM kept
UNION ALL SELECT 'processing_time', count(*) FILTER (WHERE processing_time IS NULL),
       median(processing_time::DOUBLE) FROM kept
"""

UNKNOWN_CURRENCIES_SQL = """
SELECT currency, count(*)::BIGINT AS trade_count FROM trades
WHERE currency IS NULL OR currency NOT IN (SELECT currency FROM fx_rates)
GROUP BY currency
"""

_DELIVERED = [f.name for f in TRADES.fields if f.name not in ("transaction_id", "loaded_at")]
TRADE_RESTATEMENTS_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_ORDER}) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS n FROM trades
)
SELECT * FROM (
  SELECT a.transaction_id, a.n AS deliveries,
         concat_ws(',', {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _DELIVERED)}) AS changed_columns,
         a.status AS first_status, b.status AS last_status, a.revenue AS first_revenue, b.revenue AS last_revenue,
         CASE WHEN a.currency = b.currency THEN b.revenue - a.revenue END AS revenue_change, b.loaded_at AS restated_at
  FROM o a JOIN o b ON a.transaction_id = b.transaction_id AND a.rn = 1 AND b.rn = b.n
) WHERE changed_columns != ''
"""
