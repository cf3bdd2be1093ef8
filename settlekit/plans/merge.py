"""Upsert of newly loaded trades into the published daily KPI table.

State under a root folder: ``kept`` holds the first delivery of every trade id
loaded so far (calendar-dated, numeric gaps unfilled), one part per load. Each
commit names the parts that make up the table, and parts of similar size are
rewritten as one, so that a load reads one marker and a few large parts however
many loads came before. Beside its rows, each part has

* ``sums``: per (trade_date, region) the exact sums behind the KPIs of its
  complete rows, and
* ``gaps``: its rows with a missing number, which count with the current medians.

``daily_kpi`` is the published table, each version committed with the medians
used, the parts it covers and the latest ``loaded_at`` merged.

A (trade_date, region) row of the daily KPI table can change only when

* a newly loaded trade wins its id (earliest delivery) inside that group, or
* the group holds a filled numeric cell of a column whose exact median moved.

Only those groups are recomputed, from the sums and the rows with gaps, compared
with the published rows, and the new or different ones merged into a new committed
version. Complete rows of earlier loads are read only for their ids and numbers. The
medians used and the latest ``loaded_at`` are recorded with the commit for the next merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import clean as C
from settlekit.operators import kpi as K
from settlekit.schemas import NUMERIC_COLUMNS
from settlekit.sources import sinks

KEYS = ["trade_date", "region"]
TABLE = "daily_kpi"


def _median_meta(medians: dict[str, tuple[int, float | None]]) -> dict[str, float | None]:
    return {c: m for c, (_, m) in medians.items()}


def latest_load(trades: DataFrame) -> str | None:
    v = trades.agg(F.max("loaded_at")).first()[0]
    return v.isoformat() if isinstance(v, dt.datetime) else None


def _sums(rows: DataFrame, rates: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """The sums behind the daily KPIs of ``rows``, with numeric gaps filled."""
    out = C.impute_medians(C.fill_failure_reason(rows), medians)
    return K.daily_sums(C.add_enrichment(C.convert_to_usd(out, rates)))


def _has_gap(columns: list[str]) -> Column:
    gap = F.lit(False)
    for c in columns:
        gap = gap | F.col(c).isNull()
    return gap


def _current_sums(spark: SparkSession, root: str, parts: list[dict], rates: DataFrame,
                  medians: dict[str, float | None]) -> DataFrame:
    return _read_beside(spark, root, SUMS, parts).unionByName(_sums(_read_beside(spark, root, GAPS, parts), rates, medians))


def publish_full(spark: SparkSession, root: str, parts: list[dict], rates: DataFrame, cutoff: str | None,
                 meta: dict | None = None) -> DataFrame:
    """Publish the daily KPI table over all kept rows (first publication)."""
    medians = _median_meta(C.numeric_medians(_read_parts(spark, root, parts)))
    daily = K.daily_kpi_from_sums(_current_sums(spark, root, parts, rates, medians))
    run = sinks.publish_tables(spark, {TABLE: daily}, root, meta={"medians": medians, "cutoff": cutoff, **(meta or {})})
    return spark.read.parquet(f"{root}/{TABLE}/v={run}")


def upsert_touched_groups(spark: SparkSession, root: str, parts: list[dict], new: list[dict], rates: DataFrame,
                          cutoff: str | None, meta: dict | None = None) -> DataFrame:
    """Recompute the daily KPI rows touched by the ``new`` ones among ``parts`` or by moved
    medians, merge them into the published table and return the changed rows."""
    commit = sinks.latest_commit(spark, root, TABLE)
    published = sinks.read_published(spark, root, TABLE)
    before = (commit or {}).get("medians") or {}
    medians = _median_meta(C.numeric_medians(_read_parts(spark, root, parts)))
    moved = [c for c, m in medians.items() if before.get(c) != m]
    touched = _read_beside(spark, root, GAPS, parts).where(_has_gap(moved)).select(*KEYS)
    if new:
        for beside in (SUMS, GAPS):
            touched = touched.unionByName(_read_beside(spark, root, beside, new).select(*KEYS))
    sums = _current_sums(spark, root, parts, rates, medians).join(touched.distinct(), KEYS, "left_semi")
    fresh = K.daily_kpi_from_sums(sums)
    cols = [c for c in fresh.columns if c not in KEYS]
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    changed = (
        fresh.alias("n").join(published.alias("o"), KEYS, "left")
        .where(F.col("o.transaction_count").isNull() | differs)
        .select(*KEYS, *[F.col(f"n.{c}").alias(c) for c in cols])
    )
    staged = f"{root}/_staging/changed/v={sinks.new_run_id()}"
    changed.write.mode("errorifexists").parquet(staged)
    changed = spark.read.parquet(staged)
    merged = published.join(changed.select(*KEYS), KEYS, "left_anti").unionByName(changed).orderBy(*KEYS)
    sinks.publish_tables(
        spark, {TABLE: merged}, root,
        meta={"medians": medians, "cutoff": cutoff or (commit or {}).get("cutoff"), **(meta or {})},
    )
    return changed


KEPT, SUMS, GAPS = "kept_trades", "sums", "gaps"
# So many parts of one size class become a part of the next.
FAN_IN = 8

# Folders of parts written by this process, which may go once they are rewritten.
_written: set[str] = set()


def _kept_root(root: str) -> str:
    return f"{root}/kept"


def _part_path(root: str, part: dict) -> str:
    return f"{_kept_root(root)}/{KEPT}/v={part['run']}"


def _beside_path(root: str, table: str, part: dict) -> str:
    return f"{_kept_root(root)}/{table}/v={part['beside']}"


def _paths(root: str, part: dict) -> set[str]:
    beside = {_beside_path(root, t, part) for t in (SUMS, GAPS)} if "beside" in part else set()
    return {_part_path(root, part), *beside}


def kept_parts(spark: SparkSession, root: str) -> list[dict]:
    """The parts of the kept table: run, rows and tag (null once rewritten with others), and
    the version of its sums with the rates they were made with."""
    commit = sinks.latest_commit(spark, _kept_root(root))
    return commit["parts"] if commit else []


def _read_parts(spark: SparkSession, root: str, parts: list[dict]) -> DataFrame:
    # An empty part is read only for its columns, when there is no other.
    paths = [_part_path(root, p) for p in parts if p["rows"]] or [_part_path(root, parts[-1])]
    # Parts of older states lie in folders by month and carry their load's tag.
    return spark.read.option("recursiveFileLookup", "true").parquet(*paths).drop("_load_tag")


def _read_beside(spark: SparkSession, root: str, table: str, parts: list[dict]) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").parquet(*[_beside_path(root, table, p) for p in parts])


def read_kept(spark: SparkSession, root: str) -> DataFrame | None:
    """Every committed kept row under ``root``."""
    parts = kept_parts(spark, root)
    return _read_parts(spark, root, parts) if parts else None


def _write_part(spark: SparkSession, root: str, rows: DataFrame, tag: str | None) -> dict:
    part = {"run": sinks.new_run_id(), "tag": tag}
    path = _part_path(root, part)
    rows.write.parquet(path)
    _written.add(path)
    return part | {"rows": spark.read.schema(rows.schema).parquet(path).count()}


def _rates_print(rates: DataFrame) -> str:
    """Tells one state of the rates from another."""
    return str(tuple(rates.agg(F.count(F.lit(1)), F.sum(F.xxhash64("currency", "fx_rate").cast("decimal(38,0)"))).first()))


def with_sums(spark: SparkSession, root: str, parts: list[dict], rates: DataFrame) -> list[dict]:
    """``parts`` with sums made with the present ``rates``; only missing ones are made."""
    made_with = _rates_print(rates)

    def summed(part: dict) -> dict:
        if part.get("rates") == made_with:
            return part
        rows, gap = _read_parts(spark, root, [part]), _has_gap(NUMERIC_COLUMNS)
        part = part | {"beside": sinks.new_run_id(), "rates": made_with}
        _sums(rows.where(~gap), rates, dict.fromkeys(NUMERIC_COLUMNS)).write.parquet(_beside_path(root, SUMS, part))
        rows.where(gap).write.parquet(_beside_path(root, GAPS, part))
        _written.update(_paths(root, part) - {_part_path(root, part)})
        return part

    return [summed(p) for p in parts]


def _waiting(spark: SparkSession, root: str, parts: list[dict]) -> list[dict]:
    """Parts whose rows the published KPI table doesn't cover yet."""
    covered = (sinks.latest_commit(spark, root, TABLE) or {}).get("parts", [])
    return [p for p in parts if p["tag"] is not None and p["run"] not in covered]


def _size_class(part: dict) -> int:
    size, rows = 0, part["rows"]
    while rows >= FAN_IN:
        size, rows = size + 1, rows // FAN_IN
    return size


def rewrite_small_parts(spark: SparkSession, root: str, parts: list[dict]) -> list[dict]:
    """``parts`` with those of a crowded size class rewritten as one.

    A row is rewritten once for each size class its part grows through. Parts that wait for
    their KPI rows stay as they are.
    """
    waiting = _waiting(spark, root, parts)
    classes: dict[int, list[dict]] = {}
    for p in parts:
        if p not in waiting:
            classes.setdefault(_size_class(p), []).append(p)
    for crowd in (c for c in classes.values() if len(c) >= FAN_IN):
        parts = [p for p in parts if p not in crowd]
        if any(p["rows"] for p in crowd):
            rows = _read_parts(spark, root, crowd)
            parts = [_write_part(spark, root, rows.repartitionByRange("trade_date", "transaction_id"), None), *parts]
    return parts


def append_kept(spark: SparkSession, root: str, rows: DataFrame, cal: DataFrame, rates: DataFrame,
                tag: str) -> None:
    """Add the first deliveries among ``rows`` whose ids are not kept yet.

    Work follows ``rows``: those with kept ids are dropped, the others deduplicated among
    themselves. The new rows are committed as one part tagged ``tag``, unless one has a
    currency without a rate: then the load fails and leaves nothing.
    """
    before = kept_parts(spark, root)
    parts = rewrite_small_parts(spark, root, before)
    new = rows if not parts else C.without_ids(rows, _read_parts(spark, root, parts))
    part = _write_part(spark, root, C.dedupe_trades(C.on_calendar(new, cal), ids_bound=rows), tag)
    try:
        C.require_known_currencies(_read_parts(spark, root, [part]), rates)
    except C.UnknownCurrencyError:
        _remove_written(spark, _paths(root, part))
        raise
    parts = with_sums(spark, root, [*parts, part], rates)
    sinks.publish_tables(spark, {}, _kept_root(root), meta={"load_tag": tag, "tables": [KEPT], "parts": parts})
    current = {path for p in parts for path in _paths(root, p)}
    _remove_written(spark, {path for p in before for path in _paths(root, p)} - current)


def _remove_written(spark: SparkSession, paths: set[str]) -> None:
    for path in paths & _written:
        sinks.remove_own(spark, path)
        _written.discard(path)


def merge_new_rows(spark: SparkSession, rows: DataFrame, cal: DataFrame, rates: DataFrame, root: str,
                   tag: str, cutoff: str | None, meta: dict | None = None) -> DataFrame:
    """Append the new first deliveries of ``rows`` to the kept state and upsert
    the daily KPI groups they touch; returns the new or changed daily rows.

    Re-running with the same ``tag`` after an interruption does not add the
    rows twice. Groups of rows that an interrupted run kept but did not publish
    are recomputed as well. The first merge under ``root`` publishes the whole table.
    """
    if all(p["tag"] != tag for p in kept_parts(spark, root)):
        append_kept(spark, root, rows, cal, rates, tag)
    parts = with_sums(spark, root, kept_parts(spark, root), rates)
    meta = {"load_tag": tag, "parts": [p["run"] for p in parts], **(meta or {})}
    if sinks.latest_commit(spark, root, TABLE) is None:
        return publish_full(spark, root, parts, rates, cutoff, meta)
    waiting = _waiting(spark, root, parts)
    new = [p for p in parts if p in waiting or p["tag"] == tag]
    return upsert_touched_groups(spark, root, parts, new, rates, cutoff, meta)
