"""Reading the warehouse tables and locating the job's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from settlekit.schemas import TABLE_SCHEMAS


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Where the tables ``names`` of a data folder lie."""
    return [f"{data_dir.rstrip('/')}/{n}.parquet" for n in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*table_paths(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for staged tables and streaming state.

    Taken from ``settlekit.work.dir`` when set, else from the session's
    ``spark.checkpoint.dir``, else its ``spark.sql.warehouse.dir``; each must
    name storage every executor can reach.
    """
    for key in ("settlekit.work.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    # The folder the cluster keeps managed tables in.
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared storage for one run of ``job``."""
    return f"{shared_dir(spark)}/settlekit/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared storage if it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/settlekit/checkpoints")


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed, positional load of a CSV export of ``table`` (header skipped).

    Columns bind by position to the declared schema, an empty field is NULL, and
    a malformed row fails the read (FAILFAST) instead of being dropped.
    """
    return (
        spark.read.schema(TABLE_SCHEMAS[table])
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
