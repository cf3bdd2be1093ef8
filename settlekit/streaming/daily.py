"""Keep the daily KPI table current as trades arrive, with Structured Streaming.

Trades land as Parquet files in loaded_at order. State lives in a ``kept``
table: the first delivery of every trade id seen so far, on calendar dates,
numeric gaps unfilled, with the sums behind its daily KPIs. Each micro-batch, in
``foreachBatch``:

1. drops ids already kept (a join on the id column only), keeps the batch's
   calendar-dated rows and picks the first delivery per id inside the batch;
2. fails on a currency without a rate before anything of the batch is committed;
3. appends the new kept rows and their sums as a committed part tagged with the batch id;
4. recomputes only the (trade_date, region) groups the new rows touch, plus
   groups holding filled cells of a column whose exact median moved, from the
   sums, and upserts them into the published daily KPI table.

Exact medians are recomputed from the kept table's four numeric columns (a
columnar scan, no shuffle of the history). A restart from the streaming
checkpoint skips batches whose KPI commit exists and finishes a batch whose
kept rows were committed but not yet merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlekit.plans import merge
from settlekit.schemas import TRADES
from settlekit.sources import sinks

def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, cal: DataFrame, rates: DataFrame,
                  root: str) -> None:
    """Merge one micro-batch; skipped when its KPI commit already exists."""
    tag = f"batch-{batch_id:012d}"
    done = sinks.latest_commit(spark, root, merge.TABLE)
    if done and done["batch_id"] >= batch_id:
        return
    cutoff = batch.agg(F.max("loaded_at")).first()[0]
    merge.merge_new_rows(spark, batch, cal, rates, root, tag, cutoff.isoformat() if cutoff else None,
                         meta={"batch_id": batch_id})


def start_daily_kpi_stream(spark: SparkSession, landing_dir: str, cal: DataFrame, rates: DataFrame, root: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing_dir`` keeping ``root``'s daily_kpi current."""
    stream = spark.readStream.schema(TRADES).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: process_batch(spark, df, bid, cal, rates, root)
    ).option("checkpointLocation", f"{root}/_stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_kpi(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_published(spark, root, merge.TABLE)
