"""Continuous ingest of landed trade files with Structured Streaming.

Landed files arrive as Parquet files of (file_name, line_number, line) rows in
a landing folder, one file per trade file, in file-name order. A micro-batch
takes the files that wait, up to a total size, so that a backlog of many small
files costs few batches. Each is handled in ``foreachBatch``:

* files with a bad line are quarantined whole, with their first bad line and
  reason;
* the other rows keep, per trade id, the smallest (file_name, line_number),
  and drop ids already ingested by earlier batches;
* results are written as new committed versions named by the batch id.

A batch whose commit already exists is skipped, so a restart from the
streaming checkpoint never loses or repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlekit.operators.clean import first_by
from settlekit.schemas import FEED_LINES
from settlekit.sources import sinks
from settlekit.sources.feed import LOADED_COLUMNS, accepted_rows, file_verdicts, parse_feed

TRADES_TABLE = "trades"
QUARANTINE_TABLE = "quarantine"
BYTES_PER_BATCH = 32 * 1024 * 1024


def ingest_batch(spark: SparkSession, lines: DataFrame, batch_id: int, root: str) -> None:
    """Validate one micro-batch of landed lines and append its new trades."""
    done = sinks.latest_commit(spark, root, TRADES_TABLE)
    if done and done["batch_id"] >= batch_id:
        return
    parsed = parse_feed(lines)
    verdicts = file_verdicts(parsed)
    quarantine = verdicts.where(F.col("rejected")).drop("rejected")
    good = accepted_rows(parsed, verdicts).select(*LOADED_COLUMNS)
    fresh = first_by(good, "transaction_id", ["file_name", "line_number"])
    seen = sinks.read_all_versions(spark, root, TRADES_TABLE)
    if seen is not None:
        fresh = fresh.join(seen.select("transaction_id"), "transaction_id", "left_anti")
    sinks.publish_tables(
        spark, {TRADES_TABLE: fresh.select(*LOADED_COLUMNS), QUARANTINE_TABLE: quarantine}, root,
        run_id=f"batch-{batch_id:012d}-{sinks.new_run_id()}", meta={"batch_id": batch_id},
    )


def start_trade_ingest(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from ``landing_dir`` into tables under ``root``.

    A batch takes up to ``files_per_batch`` files or, without it, files of up to
    ``BYTES_PER_BATCH`` in all (at least one).
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    stream = spark.readStream.schema(FEED_LINES).option(*limit).parquet(landing_dir)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, root))
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_trades(spark: SparkSession, root: str) -> DataFrame:
    """All trades ingested so far (one row per transaction_id)."""
    df = sinks.read_all_versions(spark, root, TRADES_TABLE)
    if df is None:
        return parse_feed(spark.createDataFrame([], FEED_LINES)).select(*LOADED_COLUMNS)
    return df
