"""Near-duplicate texts: MinHash with tensored banding, then exact comparison of full shingle sets.

Two small collections of ``GROUPS`` MinHash groups each are computed per text.
Every pair of one group from either collection is a table key, so ``GROUPS`` squared
tables need only twice ``GROUPS`` groups. Texts that share a key and whose signatures
do not rule out the threshold form families; inside a family all sets are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.llm.blocks import components, in_groups, spanning_tree, table, tiled, with_ids
from kappaflow.llm.words import WordHashes, mixed, shingles
from kappaflow.session import stage

GROUPS, GROUP_SIZE, SIGNATURE = 8, 2, 64
#: A pair at a similarity of 0.8 falls this far below it in a signature of 64 with a chance of 1e-5.
SLACK = 0.24
BUCKET_ROWS, FAMILY_SHINGLES = 1024, 1 << 20


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: size and digest of its shingle set, the groups of both collections, a signature of bytes."""
    factors = mixed(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                sets, held = [], 0
                while at + len(sets) < batch.num_rows and held < 1 << 21:
                    sets.append(shingles(batch.column(1)[at + len(sets)].as_py(), shingle_words, known))
                    held += sets[-1].size
                sizes = np.array([s.size for s in sets])
                full = np.flatnonzero(sizes)
                low = np.zeros((len(sets), SIGNATURE), np.uint64)
                if full.size:
                    every = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    for i, f in enumerate(factors):
                        low[full, i] = np.minimum.reduceat(every * f, starts)
                low = mixed(low)
                keys = low[:, :2 * GROUPS * GROUP_SIZE].reshape(len(sets), 2 * GROUPS, GROUP_SIZE)
                keys = mixed(keys[:, :, 0] * np.uint64(3) + keys[:, :, 1]).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(sets)), pa.array(sizes, pa.int64()),
                    pa.array([hashlib.md5(s).digest() if s.size else None for s in sets], pa.binary()),
                    pa.array(list(keys[:, :GROUPS]), pa.list_(pa.int64())),
                    pa.array(list(keys[:, GROUPS:]), pa.list_(pa.int64())),
                    pa.array([x.tobytes() for x in low.astype(np.uint8)], pa.binary()),
                ], names=["doc_id", "n_shingles", "digest", "one", "two", "signature"])
                at += len(sets)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, one array<long>, two array<long>, signature binary")


def _similar_signatures(threshold: float):
    least = (threshold - SLACK) * SIGNATURE

    def work(rows: pa.Table) -> pa.Table | None:
        ids = rows["doc_id"].to_numpy()
        order = np.argsort(ids)
        ids, sizes = ids[order], rows["n_shingles"].to_numpy()[order]
        marks = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)[order]

        def linked(row, others):
            fits = np.minimum(sizes[row], sizes[others]) >= threshold * np.maximum(sizes[row], sizes[others]) - 1e-9
            return fits & ((marks[others] == marks[row]).sum(1) >= least)

        root = ids[spanning_tree(len(ids), linked)]
        keep = root != ids
        return pa.table({"a": ids[keep], "b": root[keep]})
    return work


def _similar_sets(shingle_words: int, percent: int):
    known = WordHashes()

    def work(rows: pa.Table) -> pa.Table | None:
        if rows.num_rows < 2:
            return None
        ids = rows["doc_id"].to_numpy()
        order = np.argsort(ids)
        ids = ids[order]
        sets = [shingles(rows["text"][int(i)].as_py(), shingle_words, known) for i in order]
        sizes = np.array([s.size for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        present = np.zeros(codes.max() + 1, bool)

        def linked(row, others):
            fits = 100 * np.minimum(sizes[row], sizes[others]) >= percent * np.maximum(sizes[row], sizes[others])
            hit = np.zeros(len(others), bool)
            some = others[fits]
            if some.size:
                own = codes[starts[row]:starts[row + 1]]
                present[own] = True
                spans = np.concatenate([codes[starts[o]:starts[o + 1]] for o in some])
                lengths = sizes[some]
                both = np.add.reduceat(present[spans].astype(np.int64), np.cumsum(lengths) - lengths)
                present[own] = False
                hit[fits] = 100 * both >= percent * (sizes[row] + lengths - both)
            return hit

        root = ids[spanning_tree(len(ids), linked)]
        keep = root != ids
        return pa.table({"a": ids[keep], "b": root[keep]})
    return work


def bucket_members(firsts: DataFrame) -> DataFrame:
    """The ``member`` numbers of each table ``key`` that several texts share, with their count ``n``."""
    keys = (firsts.select("member", F.posexplode("one").alias("i", "x"), "two")
            .select("member", "i", "x", F.posexplode("two").alias("j", "y"))
            .select("member", F.xxhash64("i", "j", "x", "y").alias("key")))
    # Tables often repeat the same members; one bucket for each different set of them is enough.
    buckets = (keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("member").alias("who"))
               .where("n > 1").groupBy("n", "who").agg(F.min("key").alias("key")))
    # Spark takes the exploded keys for as small as the table they come from and would broadcast them.
    return keys.join(buckets.select("key", "n").hint("merge"), "key")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. An id has one text, but
    its row may be repeated. Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    doc_id reachable over links, itself included) and ``kept`` (it is that document).
    Null, empty and blank texts have no shingles and stay alone. Texts with equal sets
    are one class, compared once. A row without ``doc_id`` joins no group and is kept, its
    ``component_id`` is null. An empty table gives an empty result.

    A link at exactly 0.8 is missed with a chance of about 6e-4, one at 0.85 with 7e-5;
    links found are always confirmed on the full sets. Large buckets and families are
    tiled, so their cost grows with the tiles, not with the memory of a task.
    """
    marks = stage(signatures(docs, shingle_words))
    classes = marks.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    # Repeated rows would cancel out where members are combined below.
    firsts = stage(marks.join(classes.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
                   .groupBy("doc_id", "digest").agg(*(F.first(c).alias(c) for c in ("n_shingles", "one", "two", "signature")),
                                                    F.count("*").alias("copies"))
                   .withColumn("member", F.xxhash64("doc_id", "digest")).drop("digest"))

    members = bucket_members(firsts).join(firsts.select("member", "doc_id", "n_shingles", "signature"), "member")
    similar = in_groups(tiled(members, "doc_id", F.ceil(F.col("n") / BUCKET_ROWS)), ["key", "p", "q"],
                        _similar_signatures(percent / 100), "a long, b long")
    family = components(similar).select(F.col("id").alias("doc_id"), F.col("root").alias("family"))

    sized = family.join(firsts.select("doc_id", "n_shingles"), "doc_id")
    total = sized.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    dealt = (tiled(family.join(total, "family"), "doc_id", F.ceil(F.col("total") / FAMILY_SHINGLES))
             .select("doc_id", "family", "p", "q"))
    texts = with_ids(docs.select("doc_id", F.col("text").cast("binary").alias("text")), dealt, "doc_id")
    if not firsts.where("copies > 1").isEmpty():
        texts = texts.distinct()
    links = in_groups(texts, ["family", "p", "q"], _similar_sets(shingle_words, percent), "a long, b long")
    joined = components(links)

    roots = (classes.join(joined, classes.first_id == joined.id, "left")
             .select("digest", F.coalesce("root", "first_id").alias("root")))
    return (marks.select("doc_id", "n_shingles", "digest").join(roots, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table on runs of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, percent=80)
