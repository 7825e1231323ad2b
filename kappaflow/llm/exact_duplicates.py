"""Exact duplicates through an extendible-hash index on shared files.

The index is a folder of buckets. A directory maps the leading bits of a text's hash to
its bucket; while a bucket is overfull the directory doubles and the bucket splits.
Each bucket has one owner task, which chains texts of equal hash and compares their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.llm.blocks import table
from kappaflow.session import stage

#: Bytes of different texts that a bucket holds before it splits, and the most often that the directory doubles.
BUCKET_BYTES, MAX_DEPTH = 64 << 20, 16
HELD_BYTES = 32 << 20


def directory(sizes: dict[int, int], capacity: int = BUCKET_BYTES) -> np.ndarray:
    """First value of the leading ``MAX_DEPTH`` bits in each bucket, from the bytes under each value.

    Starts with one bucket. Every round doubles the directory, that is, looks at one more
    bit, and splits the overfull buckets in two.
    """
    below = np.zeros((1 << MAX_DEPTH) + 1, np.int64)
    below[np.fromiter(sizes, np.int64, len(sizes)) + 1] = np.fromiter(sizes.values(), np.int64, len(sizes))
    below = below.cumsum()
    starts = np.zeros(1, np.int64)
    for depth in range(MAX_DEPTH):
        ends = np.append(starts[1:], 1 << MAX_DEPTH)
        # Only buckets that span this round's whole range were split in the last one.
        full = (below[ends] - below[starts] > capacity) & (ends - starts == 1 << (MAX_DEPTH - depth))
        if not full.any():
            break
        starts = np.sort(np.append(starts, (starts + ends)[full] // 2))
    return starts


def _combined(starts: np.ndarray):
    """Per map task: one row for each text among the rows held, so that copies shrink before they travel."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list[int]] = {}
        size = 0

        def rows():
            keys = [hashlib.sha256(x).digest() for x in held]
            lead = np.array([int.from_bytes(k[:2], "big") for k in keys], np.int64)
            return pa.RecordBatch.from_arrays([
                pa.array(np.searchsorted(starts, lead, "right").astype(np.int32) - 1),
                pa.array([int.from_bytes(k[:8], "big", signed=True) for k in keys], pa.int64()),
                pa.array(held, pa.binary()), pa.array([x[0] for x in held.values()], pa.int64()),
                pa.array([x[1] for x in held.values()], pa.int64())], names=["bucket", "key", "text", "keep_id", "group_size"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                entry = held.get(text)
                if entry is None:
                    held[text] = [doc_id, 1]
                    size += len(text) + 200
                    if size > HELD_BYTES:
                        yield rows()
                        held, size = {}, 0
                else:
                    entry[0] = max(entry[0], doc_id)
                    entry[1] += 1
        if held:
            yield rows()
    return run


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per owner task, over rows sorted by key: chain the texts of each key and compare their bytes."""
    now, chain, out = None, {}, []

    def flushed():
        out.extend((b, k, hashlib.sha256(t).hexdigest(), *v) for t, (b, k, *v) in chain.items())

    for batch in batches:
        buckets, keys, _, ids, sizes = (c.to_pylist() if i != 2 else c for i, c in enumerate(batch.columns))
        for i, text in enumerate(batch.column(2)):
            if keys[i] != now:
                flushed()
                now, chain = keys[i], {}
            text = text.as_py()
            entry = chain.setdefault(text, [buckets[i], now, ids[i], 0])
            entry[2] = max(entry[2], ids[i])
            entry[3] += sizes[i]
        if out:
            yield _entries(out)
            out.clear()
    flushed()
    if out:
        yield _entries(out)


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                                      names=["bucket", "key", "text_sha256", "keep_id", "group_size"])


def build_index(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Index of the different texts of ``docs``, stored as one folder of files per bucket.

    ``marks`` holds ``text_sha256`` and ``bytes`` of every document. Columns: ``bucket``, ``key``
    (first 64 bits of the hash), ``text_sha256``, ``keep_id`` (largest doc_id) and ``group_size``.
    """
    lead = F.conv(F.substring("text_sha256", 1, MAX_DEPTH // 4), 16, 10).cast("int")
    sizes = (marks.groupBy("text_sha256").agg(F.max("bytes").alias("bytes"))
             .groupBy(lead.alias("lead")).agg(F.sum("bytes").alias("bytes")).collect())
    starts = directory({r["lead"]: r["bytes"] for r in sizes})
    combined = docs.mapInArrow(_combined(starts), "bucket int, key long, text binary, keep_id long, group_size long")
    owned = (combined.repartition("bucket").sortWithinPartitions("bucket", "key")
             .mapInArrow(_chained, "bucket int, key long, text_sha256 string, keep_id long, group_size long"))
    return stage(owned, "bucket")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are byte for byte the same; the largest ``doc_id`` of each group stays.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty, other columns are ignored.
    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Rows that repeat a ``doc_id`` are counted each and stay or go together. A row
    without ``doc_id`` is a group of its own and stays. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    marks = stage(docs.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("bytes")))
    index = build_index(docs.where("doc_id is not null"), marks)
    known = F.col("doc_id").isNotNull()
    return (marks.join(index.select("text_sha256", "keep_id", "group_size"), "text_sha256", "left")
            .select("doc_id", F.when(known, F.col("keep_id")).alias("keep_id"),
                    F.when(known, F.col("group_size")).otherwise(1).alias("group_size"),
                    (~known | (F.col("doc_id") == F.col("keep_id"))).alias("kept"), "text_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return exact_duplicates(table(spark, data_dir, "documents"))
