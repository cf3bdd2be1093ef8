"""Sinks: CSV export with read-back, and versioned publishing of result tables.

Published tables are replaced as a set. Each run writes every table to a new
version folder, then records one commit marker naming the run; readers follow
the latest marker. A failed run leaves no marker, so readers keep seeing the
previous complete set, and nothing a reader might be using is deleted in place.
A process that publishes again and again removes its own versions once they are a
few behind; those of other processes are left to whoever looks after the storage.
The marker also carries run metadata such as an incremental cutoff.
"""

from __future__ import annotations

import contextvars
import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A field may hold line breaks, so a reader can't start inside a file: each is read whole by
# one task, and large tables need many files.
CSV_FILE_ROWS = 500_000
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "dateFormat": "yyyy-MM-dd",
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV files, each with a header line.

    An existing folder is refused unless the caller passes ``mode="overwrite"``.

    Fields with commas, quotes or line breaks are double-quoted with quotes
    doubled; NULL is an empty field; dates are yyyy-MM-dd; timestamps are ISO
    8601 with microseconds in UTC; decimals keep their scale; text is written
    exactly (no trimming). No file has more than ``CSV_FILE_ROWS`` rows.
    """
    df.write.mode(mode).options(**_csv_options()).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``export_csv`` back with a declared schema."""
    return (
        spark.read.schema(schema)
        .options(**_csv_options())
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def new_run_id() -> str:
    """Sortable, unique id of one publishing run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_concurrently(tasks: list, max_workers: int = 8) -> list:
    """Run independent Spark actions from several driver threads, so small jobs
    (one per output table) share the cluster instead of queueing; results in
    task order, and the first failure is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        # Each task knows which job it belongs to.
        futures = [pool.submit(contextvars.copy_context().run, t) for t in tasks]
        return [f.result() for f in futures]


def published_counts(spark: SparkSession, root: str, names: list[str]) -> dict[str, int]:
    """Row counts of the current versions of ``names`` (read concurrently)."""
    counts = run_concurrently([lambda n=n: read_published(spark, root, n).count() for n in names])
    return dict(zip(names, counts))


# Versions this process has committed, oldest first, by root and set of tables.
_committed: dict[tuple[str, ...], list[str]] = {}


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   run_id: str | None = None, meta: dict | None = None, keep: int | None = None) -> str:
    """Write each table as a new version under ``root`` and commit them together.

    Returns the run id. Tables are written first; the commit marker last. ``meta`` may name
    further ``tables`` that the caller has written under this run id. With ``keep``, the
    versions of the same tables that this process committed before go, except for the last
    ``keep`` in all, so that readers of a recent version are not disturbed.
    """
    run_id = run_id or new_run_id()
    run_concurrently(
        [lambda n=name, d=df: d.write.mode("errorifexists").parquet(f"{root}/{n}/v={run_id}")
         for name, df in tables.items()]
    )
    names = sorted({*tables, *(meta or {}).get("tables", [])})
    marker = json.dumps({"run_id": run_id, **(meta or {}), "tables": names})
    spark.createDataFrame([(marker,)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{root}/_commits/{run_id}"
    )
    if keep:
        own = _committed.setdefault((root, *names), [])
        own.append(run_id)
        while len(own) > keep:
            old = own.pop(0)
            # The marker goes first, so that no reader is sent to missing data.
            for path in (f"{root}/_commits/{old}", *(f"{root}/{n}/v={old}" for n in names)):
                remove_own(spark, path)
    return run_id


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this process."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing),
    listed through the Hadoop FileSystem of the path's scheme, without a job."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def _read_marker(spark: SparkSession, root: str, run_id: str) -> dict:
    rows = spark.read.text(f"{root}/_commits/{run_id}").collect()
    return json.loads(rows[0]["value"])


def commit_ids(spark: SparkSession, root: str) -> list[str]:
    """Run ids with a commit marker under ``root``, oldest first."""
    return sorted(n for n in _child_names(spark, f"{root}/_commits") if not n.startswith((".", "_")))


def commits(spark: SparkSession, root: str) -> list[dict]:
    """Every commit marker under ``root`` (one small row per committed run)."""
    ids = commit_ids(spark, root)
    if not ids:
        return []
    rows = spark.read.text([f"{root}/_commits/{i}" for i in ids]).collect()
    return [json.loads(r["value"]) for r in rows]


def read_all_versions(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Union of every committed version of an append-only ``table``."""
    paths = [f"{root}/{table}/v={c['run_id']}" for c in commits(spark, root) if table in c.get("tables", [])]
    return spark.read.parquet(*paths) if paths else None


def latest_commit(spark: SparkSession, root: str, table: str | None = None) -> dict | None:
    """The newest commit marker under ``root`` (optionally one holding ``table``).

    Markers are read newest first until one matches, usually just one.
    """
    for run_id in reversed(commit_ids(spark, root)):
        marker = _read_marker(spark, root, run_id)
        if table is None or table in marker.get("tables", []):
            return marker
    return None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current committed version of ``table`` under ``root``."""
    commit = latest_commit(spark, root, table)
    if commit is None:
        raise FileNotFoundError(f"No committed version of {table} under {root}")
    return spark.read.parquet(f"{root}/{table}/v={commit['run_id']}")
