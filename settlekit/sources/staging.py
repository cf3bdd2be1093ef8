"""Intermediate tables on the cluster's shared storage.

A staged table shares work between jobs and cuts the lineage, so that a lost
executor costs one stage and not the whole job. Each lies in a fresh folder, which
no later read can mistake for older data.

* Tables staged by a function marked ``@removes_staged`` go when it returns.
* ``shared`` keeps what it built for as long as the files it was built from stay as
  they are, so that many queries over unchanged tables share it.
* Everything else goes when the Python process ends, also after its session was stopped.
"""

from __future__ import annotations

import atexit
import functools
from collections.abc import Callable
from contextvars import ContextVar
from typing import TypeVar

from py4j.protocol import Py4JNetworkError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.sources.tables import new_run_dir

T = TypeVar("T")

# Folders of this process, each with the JVM objects that can remove it without a session.
_made: dict[str, tuple] = {}
_owner: ContextVar[list[str] | None] = ContextVar("staged by the running job", default=None)
_shared: dict[tuple, list[tuple[tuple, object, list[str]]]] = {}


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh shared folder that goes with the job that asked for it, or with this process."""
    if not _made:
        atexit.register(_remove_made)
    path, context = new_run_dir(spark, name), spark.sparkContext
    _made[path] = (context._jvm, context._jsc.hadoopConfiguration())
    if (own := _owner.get()) is not None:
        own.append(path)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_made(paths: list[str]) -> None:
    """Remove folders that ``new_folder`` gave out in this process."""
    for path in paths:
        jvm, conf = _made.pop(path)
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)


def _remove_made() -> None:
    try:
        remove_made(list(_made))
    except (Py4JNetworkError, ConnectionError):
        pass  # the JVM has gone, and with it the way to the storage


def removes_staged(job: Callable[..., T]) -> Callable[..., T]:
    """Mark a job whose result doesn't read the tables it staged: they go when it ends or fails."""
    @functools.wraps(job)
    def run(*args, **kwargs) -> T:
        own: list[str] = []
        before = _owner.set(own)
        try:
            return job(*args, **kwargs)
        finally:
            _owner.reset(before)
            remove_made(own)

    return run


def file_states(spark: SparkSession, paths: list[str]) -> tuple:
    """A fingerprint of the names, sizes and times of change of all files under ``paths``."""
    # Only the listing is read: the content column is never selected.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    prints = (F.xxhash64("path", "length", F.unix_micros("modificationTime"), F.lit(seed)) for seed in (1, 2))
    return tuple(files.agg(F.count("*"), *(F.bit_xor(p) for p in prints)).first())


def shared(spark: SparkSession, name: str, paths: list[str], build: Callable[[], T]) -> T:
    """What ``build`` returned for the present state of the files at ``paths``.

    It is built again once a file has changed. The tables staged for the state before
    that one are kept for queries that still read them; older ones are removed.
    """
    kept = _shared.setdefault((spark.sparkContext.applicationId, name, *paths), [])
    state = file_states(spark, paths)
    if not kept or kept[-1][0] != state:
        own: list[str] = []
        before = _owner.set(own)
        try:
            kept.append((state, build(), own))
        finally:
            _owner.reset(before)
        while len(kept) > 2:
            remove_made(kept.pop(0)[2])
    return kept[-1][1]
