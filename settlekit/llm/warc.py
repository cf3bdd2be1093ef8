"""Web archives: writing pages as WARC records, reading them back, and merging the indexes.

Archives are WARC 1.1 files compressed with gzip. Pages with equal payloads are stored
once; the others are revisit records. While archives are read, each task lists its
captures in order, as one run; the runs are then merged by loser trees, range by range,
into capture histories ordered by URL key and time over all archives.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.sources.staging import new_folder, stage

MIN_REVISIT_BYTES = 1000
RANGE_ROWS = 2_000
MAX_RANGES = 4_096
END = "\r\n\r\n"
CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string")
ARROW = pa.schema([(name, {"string": pa.string(), "long": pa.int64()}[kind]) for name, kind in map(str.split, CAPTURE.split(", "))])
FIELDS = ARROW.names


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write one record for each page to gzip-compressed WARC files in ``path``.

    Of pages with equal html of at least MIN_REVISIT_BYTES, that with the largest id is
    a response and the others revisit it. Null html is an empty payload, a null url an
    empty one; ``captured_at`` is an ISO 8601 string, by default the start of 1970.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("html", F.lit("")).alias("payload"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce(captured_at if captured_at is not None else F.lit(None).cast("string"), F.lit("1970-01-01T00:00:00Z")).alias("at"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary"))).withColumn("bytes", F.octet_length("payload").cast("long"))
    first = stage(rows.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest", "bytes").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "warc")
    joined = rows.join(first, ["digest", "bytes"], "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    record = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.col("at")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("original"), F.lit(">"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)), F.lit(END), block)
    joined.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """The host's labels in reverse and then the rest, so that a site's pages sort together."""
    found = re.match(r"(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?(.*)", url, re.S)
    if not found:
        return url
    host, port, rest = found[1].lower(), found[2] or "", found[3]
    return ",".join(reversed(re.sub(r"^www\d*\.", "", host).split("."))) + port + ")" + (rest or "/")


def parse_records(lines):
    """(headers, payload size, digest of the payload or None) of every record.

    ``lines`` are those of whole archives one after another, without their line feeds.
    """
    lines = iter(lines)
    for line in lines:
        if line in (b"", b"\r"):
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        for line in lines:
            if line in (b"", b"\r"):
                break
            name, _, value = line.rstrip(b"\r").partition(b": ")
            headers[name.decode()] = value.decode()
        left, parts = int(headers["Content-Length"]), []
        while left > 0:
            line = next(lines) + b"\n"
            parts.append(line[:left])
            left -= len(line)
        http, _, payload = b"".join(parts).partition(END.encode())
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        if headers["WARC-Type"] == "response" and len(payload) != size:
            raise ValueError(f"record {headers['WARC-Record-ID']} is cut short")
        yield headers, size, hashlib.sha1(payload).hexdigest() if headers["WARC-Type"] == "response" else None


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives in ``path``; each task's rows are one run in key order.

    Payloads are hashed again while they are read; a response whose digest differs from
    its header fails the read. Archives are not split, so a task sees whole records.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"), F.col("_metadata.file_name").alias("archive"))

    def parsed(batches):
        current = [""]

        def each():
            for batch in batches:
                for line, archive in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    current[0] = archive
                    yield line

        rows = []
        page = lambda h, name: int(h[name][10:-1]) if len(h.get(name, "")) > 11 else None
        for h, size, digest in parse_records(each()):
            stated = h["WARC-Payload-Digest"].partition(":")[2]
            if digest not in (None, stated):
                raise ValueError(f"record {h['WARC-Record-ID']} doesn't match its digest")
            rows.append((url_key(h.get("WARC-Target-URI", "")), h["WARC-Date"], page(h, "WARC-Record-ID"), size, stated,
                         h["WARC-Type"], page(h, "WARC-Refers-To"), current[0]))
            if len(rows) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW)], FIELDS)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW)], FIELDS)

    return lines.mapInArrow(parsed, CAPTURE).withColumn("run", F.spark_partition_id()).sortWithinPartitions("url_key", "captured_at", "page_id")


def merge_sorted(runs: list) -> list:
    """The keys of all ``runs`` in order, by a tree in which every inner node keeps its loser.

    Each run is an iterator of ascending keys. No two keys may be equal.
    """
    k = len(runs)
    if k < 2:
        return list(runs[0]) if runs else []
    over = object()
    head = [next(run, over) for run in runs]
    tree = [0] * k

    def beats(a: int, b: int) -> bool:
        return head[b] is over or (head[a] is not over and head[a] < head[b])

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, tree[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner, merged = play(1), []
    while head[winner] is not over:
        merged.append(head[winner])
        head[winner] = next(runs[winner], over)
        node = (winner + k) // 2
        while node:
            if beats(tree[node], winner):
                tree[node], winner = winner, tree[node]
            node //= 2
    return merged


def _keys(captures) -> list[tuple[str, str, int]]:
    pages = (-1 if p is None else p for p in captures["page_id"].to_pylist())
    return list(zip(captures["url_key"].to_pylist(), captures["captured_at"].to_pylist(), pages))


def merge_index(runs: DataFrame) -> DataFrame:
    """The captures of all runs with their place in the one global order.

    ``section`` and ``place`` order the captures by url_key, captured_at and page_id
    over all archives. Sections are key ranges of about equal size, so that many captures
    of one URL are spread as well; each merges its stretch of every run in one task.
    """
    total = runs.count()
    sections = min(MAX_RANGES, max(1, total // RANGE_ROWS))
    share = int(min(1.0, 64 * sections / max(1, total)) * 1_000_000)
    sample = runs.where(F.pmod(F.xxhash64("url_key", "captured_at", "page_id"), F.lit(1_000_000)) < share).select(
        "url_key", "captured_at", F.coalesce("page_id", F.lit(-1))).collect()  # about 64 for each section
    sample = sorted(map(tuple, sample))
    cuts = runs.sparkSession.sparkContext.broadcast(
        sorted({sample[i * len(sample) // sections] for i in range(1, sections)}) if sample else [])

    def stretches(batches):
        for batch in batches:
            at = np.array([bisect_right(cuts.value, key) for key in _keys(batch)], np.int32)
            run = batch["run"].to_numpy()
            edges = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(run, prepend=-1) != 0))
            packed = []
            for a, b in zip(edges, [*edges[1:], len(at)]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as out:
                    out.write_batch(batch.slice(a, b - a))
                packed.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(at[edges]), pa.array(packed, pa.binary())], ["section", "captures"])

    def merged(parts: pa.Table) -> pa.Table:
        pieces = [pa.ipc.open_stream(p).read_all() for p in parts["captures"].to_pylist()]
        runs_here, start = {}, 0
        for piece in pieces:
            keys = [(*key, start + i) for i, key in enumerate(_keys(piece))]
            runs_here.setdefault(piece["run"][0].as_py(), []).append(keys)
            start += len(keys)
        ordered = merge_sorted([chain.from_iterable(sorted(run, key=lambda keys: keys[0])) for run in runs_here.values()])
        table = pa.concat_tables(pieces).select(FIELDS).take(pa.array([key[-1] for key in ordered]))
        section = pa.array(np.full(start, parts["section"][0].as_py(), np.int32))
        return table.append_column("section", section).append_column("place", pa.array(np.arange(start)))

    return runs.mapInArrow(stretches, "section int, captures binary").groupBy("section").applyInArrow(
        merged, f"{CAPTURE}, section int, place long")


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` as archives and return their merged index, read from the archives.

    Without ``path`` the archives lie in a shared folder that lives as long as this process.
    """
    path = path or new_folder(pages.sparkSession, "archives") + "/warc"
    write_archives(pages, path)
    return merge_index(stage(read_runs(pages.sparkSession, path), "capture-runs"))
