"""Landed CSV trade files: parse, validate and load them whole or not at all.

The input is one row per physical line (file_name, line_number, line). Fields
are split with a quote-aware regular expression and typed with ``try_*``
casts, all JVM-side. A file with any bad line loads nothing, as a bulk load
aborting on its first error would; the verdict per file is an aggregate over
its lines, combined map-side, so one enormous file is no hotter than a small
one, and rejected data lines are removed with an anti join on the (small)
set of rejected file names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.joins import spread
from settlekit.schemas import TRADE_FILE_COLUMNS

# A field is either a double-quoted string (quotes inside doubled) or a run of
# non-comma characters; each match starts at the line start or after a comma. Possessive
# repeats never go back, so a field of any length needs no stack.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD_PATTERN = rf"(?:^|,)({QUOTED}(?=,|\z)|[^,]*+)"
QUOTED_PATTERN = rf"^{QUOTED}\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
INT_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(?:\d++(?:\.\d{{0,{scale}}}0*+)?|\.(?=\d)\d{{0,{scale}}}0*+)\z"

# Column limits of the landed fields, in characters.
FIELD_LIMITS = {
    "transaction_id": 15, "asset_class": 20, "counterparty_id": 10, "region": 10,
    "currency": 5, "status": 10, "failure_reason": 50, "employee_id": 10,
}
DECIMAL_TYPES = {
    "trade_value": "decimal(18,2)", "revenue": "decimal(18,2)",
    "operational_cost": "decimal(18,2)", "processing_time": "decimal(6,1)",
}
N_FIELDS = len(TRADE_FILE_COLUMNS)

LOADED_COLUMNS = TRADE_FILE_COLUMNS + ["file_name", "line_number"]


def _unquote(raw: Column) -> Column:
    inner = F.replace(F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"') & raw.rlike(QUOTED_PATTERN), inner).otherwise(raw)


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``__raw`` (the raw fields) and ``__f`` (unquoted field texts). A quote inside a
    field that doesn't begin with one is text."""
    quoted = F.regexp_extract_all(F.col("line"), F.lit(FIELD_PATTERN), 1)
    raw = F.when(F.col("line").contains('"'), quoted).otherwise(F.split("line", ",", -1))
    return lines.withColumn("__raw", raw).withColumn("__f", F.transform("__raw", _unquote))


def _field(i: int) -> Column:
    return F.get(F.col("__f"), i)


def _typed() -> dict[str, Column]:
    """Typed value of each field; NULL when it does not parse."""
    out: dict[str, Column] = {}
    for i, name in enumerate(TRADE_FILE_COLUMNS):
        f = _field(i)
        if name in ("trade_date", "settlement_date"):
            out[name] = F.when(f.rlike(DATE_PATTERN), F.try_to_date(f, "yyyy-MM-dd"))
        elif name == "trade_hour":
            out[name] = F.when(f.rlike(INT_PATTERN), f.try_cast("int")).try_cast("smallint")
        elif name in DECIMAL_TYPES:
            # A cast would round surplus decimals, so such an amount doesn't fit.
            scale = DECIMAL_TYPES[name][:-1].split(",")[1]
            out[name] = F.when(f.rlike(DECIMAL_PATTERN.format(scale=scale)), f.try_cast(DECIMAL_TYPES[name]))
        elif name == "sla_met":
            out[name] = F.when(f == "True", F.lit(True)).when(f == "False", F.lit(False))
        elif name == "failure_reason":
            out[name] = F.when(f != "", f)
        else:
            out[name] = f
    return out


def _problems(typed: dict[str, Column]) -> Column:
    """Array of the reasons a data line is bad (empty when it is good)."""
    checks = [
        (F.size("__raw") != N_FIELDS, F.lit("field count")),
        # A quoted field that is never closed, or has text after its closing quote.
        (F.exists("__raw", lambda r: r.startswith('"') & ~r.rlike(QUOTED_PATTERN)), F.lit("malformed quoting")),
    ]
    for i, name in enumerate(TRADE_FILE_COLUMNS):
        f = _field(i)
        if name != "failure_reason":
            checks.append((f.isNull() | (f == ""), F.lit(f"empty {name}")))
        if name in FIELD_LIMITS:
            checks.append((F.length(f) > FIELD_LIMITS[name], F.lit(f"{name} too long")))
        if name in ("trade_date", "settlement_date") or name in DECIMAL_TYPES or name == "sla_met":
            checks.append(((f != "") & typed[name].isNull(), F.lit(f"bad {name}")))
        if name == "trade_hour":
            checks.append(((f != "") & ~F.coalesce(typed[name].between(0, 23), F.lit(False)),
                           F.lit("bad trade_hour")))
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), msg) for cond, msg in checks])
    return F.filter(flags, lambda x: x.isNotNull())


def parse_feed(lines: DataFrame) -> DataFrame:
    """Every data line (header lines skipped) with typed columns, its problems
    (``problems``, empty when good), ``is_bad``, file_name and line_number.

    Select from the result with aggregates or joins rather than filters on
    ``problems``/``is_bad``: a filter would be pushed into the parse and repeat
    the field split once per reference.
    """
    data = split_fields(spread(lines.where(F.col("line_number") > 1)))
    typed = _typed()
    problems = _problems(typed)
    return data.select(
        *[typed[c].alias(c) for c in TRADE_FILE_COLUMNS],
        "file_name", "line_number",
        problems.alias("problems"),
    ).withColumn("is_bad", F.size("problems") > 0)


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """Per file: ``rejected`` and its first bad line with the reasons (NULL when
    accepted). An aggregate, so a huge file costs no more than a small one."""
    first = F.min(F.when(F.col("is_bad"), F.struct(
        "line_number", F.array_join("problems", "; ").alias("reason")
    )))
    agg = parsed.groupBy("file_name").agg(F.max("is_bad").alias("rejected"), first.alias("__b"))
    return agg.select("file_name", "rejected", F.col("__b.line_number").alias("first_bad_line"),
                      F.col("__b.reason").alias("reason"))


def rejected_trade_files(lines: DataFrame) -> DataFrame:
    """Files with a bad line: file_name, first_bad_line, reason (of that line)."""
    return file_verdicts(parse_feed(lines)).where(F.col("rejected")).drop("rejected")


def accepted_rows(parsed: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Parsed rows of the files without a bad line."""
    verdicts = verdicts if verdicts is not None else file_verdicts(parsed)
    rejected = verdicts.where(F.col("rejected")).select("file_name")
    return parsed.join(rejected, "file_name", "left_anti")


def load_trade_files(lines: DataFrame) -> DataFrame:
    """Typed trade rows of every file without a bad line, with file_name and
    line_number; repeated files and ids are kept as landed."""
    return accepted_rows(parse_feed(lines)).select(*LOADED_COLUMNS)


def reconcile_counts(lines: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Per landed file: data lines (lines minus one header), rows loaded from
    it (0 when rejected), and OK / MISMATCH. Reports, never raises."""
    loaded = loaded if loaded is not None else load_trade_files(lines)
    source = lines.groupBy("file_name").agg((F.count(F.lit(1)) - 1).alias("source_rows"))
    got = loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded_rows"))
    j = source.join(got, "file_name", "left").withColumn(
        "loaded_rows", F.coalesce("loaded_rows", F.lit(0)).cast("long")
    )
    return j.select(
        "file_name", F.col("source_rows").cast("long"), "loaded_rows",
        F.when(F.col("source_rows") == F.col("loaded_rows"), "OK").otherwise("MISMATCH").alias("status"),
    )
