"""Warehouse load: dimensions first, then landed trade files, then reconcile.

Trade files are taken in ascending file-name order. A file is accepted whole
when it parses cleanly, none of its ids repeats inside it or in an earlier
accepted file, and every date, counterparty and employee it references exists.

The order only matters for files that share ids with other candidate files
(typically a re-sent copy, or one that begins with the last trades of the file
before). Ids held by the same files say the same thing, so they are reduced to one
row per file and group of files. That small table is walked in name order, in as
many steps as its size asks for, however long the chains of files are.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.joins import sized_broadcast
from settlekit.functions.numeric import count_if
from settlekit.sources import sinks
from settlekit.sources.feed import LOADED_COLUMNS, parse_feed
from settlekit.sources.staging import stage

WAREHOUSE_TABLE_NAMES = ["calendar", "employees", "counterparties", "trades"]
SETTLED_AT_ONCE = 1_000_000
VERSIONS_KEPT = 3


def _flag_unknown(rows: DataFrame, column: str, known: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: the value of ``column`` is not in the one-column table ``known``."""
    keys = sized_broadcast(known.toDF(column).distinct().withColumn("__known", F.lit(True)))
    return rows.join(keys, column, "left").withColumn(flag, F.col("__known").isNull()).drop("__known")


def checked_lines(lines: DataFrame, cal: DataFrame, counterparties: DataFrame, employees: DataFrame) -> DataFrame:
    """Every data line, typed, with its ``problems`` and its faults as flags: is_bad, unknown_date,
    unknown_counterparty and unknown_employee. Written once, as several steps read it."""
    rows = parse_feed(lines).select(*LOADED_COLUMNS, "is_bad", "problems")
    days = cal.select("cal_date")
    rows = _flag_unknown(rows, "trade_date", days, "__trade_date")
    rows = _flag_unknown(rows, "settlement_date", days, "__settlement_date")
    rows = _flag_unknown(rows, "counterparty_id", counterparties.select("counterparty_id"), "unknown_counterparty")
    rows = _flag_unknown(rows, "employee_id", employees.select("employee_id"), "unknown_employee")
    return stage(rows.select(*LOADED_COLUMNS, "is_bad", "problems", (F.col("__trade_date") | F.col("__settlement_date")).alias("unknown_date"),
                             "unknown_counterparty", "unknown_employee"), "checked-lines")


def take_in_order(files: pd.DataFrame) -> pd.DataFrame:
    """Accept or refuse each file, in name order: it is refused if a group of ids it holds was
    taken before. ``files`` has a row per file and group: file_name, held_by, taken (by a file
    settled earlier). Returns them with ``accepted``."""
    files = files.sort_values("file_name", key=lambda names: names.str.encode("utf-8"), kind="stable")
    taken = set(files["held_by"][files["taken"]])
    verdicts = {}
    for name, groups in files.groupby("file_name", sort=False)["held_by"]:
        verdicts[name] = taken.isdisjoint(groups)
        if verdicts[name]:
            taken.update(groups)
    return files.assign(accepted=files["file_name"].map(verdicts).astype(bool))[["file_name", "held_by", "accepted"]]


def _settle_shared(occurrences: DataFrame, at_once: int = SETTLED_AT_ONCE) -> DataFrame:
    """Accept or refuse files that share ids, in file-name order.

    ``occurrences`` holds distinct (transaction_id, file_name) of candidate files.
    Returns (file_name, accepted) of the files that share an id with another. Files are
    settled in steps of about ``at_once`` rows, each in the light of those before.
    """
    holders = occurrences.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("files"),
        # Equal for ids that lie in the same files.
        F.concat(F.bit_xor(F.xxhash64("file_name")), F.lit("/"), F.bit_xor(F.xxhash64("file_name", F.lit(1)))).alias("held_by"),
    ).where(F.col("files") > 1)
    held = stage(occurrences.join(holders, "transaction_id").select("held_by", "file_name").distinct(), "shared-files")
    steps = -(-held.count() // at_once) or 1
    ranges = stage(held.repartitionByRange(steps, "file_name").withColumn("step", F.spark_partition_id()), "shared-files")
    settled = stage(ranges.select("file_name", "held_by", F.lit(False).alias("accepted")).limit(0), "settled-files")
    for step in range(steps):
        taken = settled.where("accepted").select("held_by", F.lit(True).alias("before"))
        rows = ranges.where(F.col("step") == step).join(taken, "held_by", "left").select(
            "step", "file_name", "held_by", F.coalesce("before", F.lit(False)).alias("taken"))
        done = stage(rows.groupBy("step").applyInPandas(take_in_order, "file_name string, held_by string, accepted boolean"), "settled-files")
        settled = settled.unionByName(done)
    return settled.select("file_name", "accepted").distinct()


def file_decisions(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Per landed file of ``lines``: data_lines, accepted, loaded_rows and, if it was
    refused, the reason, the first line it applies to and, for an id that is already
    loaded, the file it came from. ``rows`` are the ``checked_lines`` of ``lines``.

    Of several reasons the first counts: bad_line, repeated_id (in the file),
    loaded_id (by an earlier accepted file), unknown_date, unknown_counterparty,
    unknown_employee. A file with only a header is accepted.
    """
    def first_line(flag: Column) -> Column:
        return F.min(F.when(flag, F.col("line_number")))

    unknown = ["unknown_date", "unknown_counterparty", "unknown_employee"]
    own = rows.groupBy("file_name").agg(first_line(F.col("is_bad")).alias("bad_line"),
                                        *(first_line(F.col(c)).alias(c) for c in unknown))
    again = rows.groupBy("file_name", "transaction_id").agg(F.min("line_number").alias("__first"), F.count(F.lit(1)).alias("__n"))
    repeated = (rows.select("file_name", "transaction_id", "line_number")
                .join(again.where(F.col("__n") > 1), ["file_name", "transaction_id"])
                .where(F.col("line_number") > F.col("__first"))
                .groupBy("file_name").agg(F.min("line_number").alias("repeated_id")))
    files = stage(
        lines.groupBy("file_name").agg(count_if(F.col("line_number") > 1).alias("data_lines"))
        .join(own, "file_name", "left").join(repeated, "file_name", "left"), "landed-files")
    sound = F.coalesce("bad_line", "repeated_id", *unknown).isNull()
    ids = rows.select("transaction_id", "file_name", "line_number")
    settled = _settle_shared(ids.join(files.where(sound).select("file_name"), "file_name", "left_semi").drop("line_number"))
    files = files.join(settled, "file_name", "left").withColumn("accepted", sound & F.coalesce("accepted", F.lit(True)))

    # An id lies in one accepted file at most.
    loaded = ids.join(files.where("accepted").select("file_name"), "file_name", "left_semi").select(
        "transaction_id", F.col("file_name").alias("loaded_by"))
    maybe = files.where(~F.col("accepted") & F.col("bad_line").isNull() & F.col("repeated_id").isNull()).select("file_name")
    blocked = (ids.join(maybe, "file_name", "left_semi").join(loaded, "transaction_id")
               .where(F.col("loaded_by") < F.col("file_name"))
               .groupBy("file_name").agg(F.min(F.struct("line_number", "loaded_by")).alias("blocked")))
    files = files.join(blocked, "file_name", "left").withColumn("loaded_id", F.col("blocked.line_number"))
    reasons = ["bad_line", "repeated_id", "loaded_id", *unknown]
    why = F.coalesce(*(F.when(F.col(c).isNotNull(), F.lit(c)) for c in reasons))
    return files.select(
        "file_name", "data_lines", "accepted", F.when(F.col("accepted"), F.col("data_lines")).otherwise(0).alias("loaded_rows"),
        why.alias("reason"), F.coalesce(*reasons).alias("first_line"),
        F.when(why == "loaded_id", F.col("blocked.loaded_by")).alias("loaded_by"))


@dataclass
class WarehouseLoad:
    target: str
    run_id: str
    trades: DataFrame
    report: DataFrame
    decisions: DataFrame


def load_warehouse(spark: SparkSession, lines: DataFrame, cal: DataFrame, counterparties: DataFrame,
                   employees: DataFrame, target: str) -> WarehouseLoad:
    """Replace the four warehouse tables under ``target`` and reconcile source
    and loaded row counts per table.

    Dimensions and the trades of accepted files are written first, with the reconciliation
    report and the decision on each file, and then committed together: readers
    (``sinks.read_published``) see the old warehouse or the new one, and a run that stops in
    between leaves the old one whole.
    """
    dims = {"calendar": cal, "employees": employees, "counterparties": counterparties}
    run = sinks.new_run_id()
    rows = checked_lines(lines, cal, counterparties, employees)
    decisions = stage(file_decisions(lines, rows), "file-decisions")
    accepted = decisions.where("accepted").select("file_name")
    tables = {**dims, "trades": rows.join(accepted, "file_name", "left_semi").select(*LOADED_COLUMNS), "file_decisions": decisions}
    # Dimensions come before the trades that refer to them.
    for names in (list(dims), ["trades", "file_decisions"]):
        sinks.run_concurrently([lambda n=n: tables[n].write.parquet(f"{target}/{n}/v={run}") for n in names])
    counts = [df.count for df in dims.values()]
    counts += [spark.read.parquet(f"{target}/{n}/v={run}").count for n in [*dims, "trades"]]
    counts = sinks.run_concurrently(counts)
    source, loaded = dict(zip(dims, counts)), dict(zip([*dims, "trades"], counts[len(dims):]))
    source["trades"] = decisions.agg(F.coalesce(F.sum("data_lines"), F.lit(0))).first()[0]
    counts = [(n, source[n], loaded[n], "OK" if source[n] == loaded[n] else "MISMATCH")
              for n in WAREHOUSE_TABLE_NAMES]
    report = spark.createDataFrame(counts, "table_name string, source_rows bigint, loaded_rows bigint, status string")
    sinks.publish_tables(spark, {"reconciliation": report.coalesce(1)}, target, run_id=run, meta={"tables": list(tables)}, keep=VERSIONS_KEPT)
    for name, src, got, status in counts:
        print(f"{name}: {src} source rows, {got} loaded, {status}")
    published = (spark.read.parquet(f"{target}/{t}/v={run}") for t in ("trades", "reconciliation", "file_decisions"))
    return WarehouseLoad(target, run, *published)


UNKNOWN = ["unknown_date", "unknown_counterparty", "unknown_employee"]


def recover_trades(rows: DataFrame, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trades that refused files hold on sound lines, and the lines of all files that aren't sound.

    ``rows`` are the ``checked_lines`` of the files and ``decisions`` what became of them. A
    trade that stands in an accepted file is not recovered; of several sound lines with one id
    the first by file name and line counts. Faulty lines come with their ``reason``.
    """
    faulty = F.col("is_bad") | F.greatest(*UNKNOWN)
    accepted = decisions.where("accepted").select("file_name")
    loaded = rows.join(accepted, "file_name", "left_semi").select("transaction_id")
    sound = rows.where(~faulty).join(accepted, "file_name", "left_anti").join(loaded, "transaction_id", "left_anti")
    place = ["file_name", "line_number"]
    first = sound.groupBy("transaction_id").agg(F.min(F.struct(*place, *(c for c in LOADED_COLUMNS if c not in place))).alias("t"))
    reasons = F.concat_ws("; ", "problems", *(F.when(F.col(c) & ~F.col("is_bad"), F.lit(c.replace("_", " "))) for c in UNKNOWN))
    return first.select(*(f"t.{c}" for c in LOADED_COLUMNS)), rows.where(faulty).select(*place, reasons.alias("reason"))


def add_recovered(spark: SparkSession, recovered: DataFrame, faulty: DataFrame, lines: DataFrame, target: str) -> int:
    """Add recovered trades to the warehouse under ``target`` and set the faulty lines aside.

    Trades already there are not added again, so a second run adds none. Returns how many were.
    """
    held = sinks.read_published(spark, target, "trades")
    new = stage(recovered.join(held.select("transaction_id"), "transaction_id", "left_anti").select(*LOADED_COLUMNS), "recovered")
    quarantine = lines.join(faulty, ["file_name", "line_number"]).select("file_name", "line_number", "line", "reason")
    added = new.count()
    tables = {"quarantine": quarantine} | ({"trades": held.select(*LOADED_COLUMNS).unionByName(new)} if added else {})
    sinks.publish_tables(spark, tables, target, keep=VERSIONS_KEPT)
    return added
