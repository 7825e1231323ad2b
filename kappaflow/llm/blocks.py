"""Building blocks of the pairwise operators: tiles of large groups, streamed groups, components.

A group (a hash bucket, a family of similar texts, a label) may hold any share
of all rows. It is dealt into blocks of bounded size, and every pair of blocks
becomes one tile, so that each pair of rows meets in exactly one tile while no
task ever holds the group. Tiles return counts and spanning trees, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kappaflow.session import stage


def table(spark, data_dir: str, name: str) -> DataFrame:
    """One corpus table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def query_blocks(items: DataFrame, block_chars: int = 1 << 23) -> Iterator[list[tuple[str, bytes]]]:
    """The different items (``item_id`` as text, ``text``) in blocks of about ``block_chars`` characters each.

    A stated set of queries is compared with all rows block by block, so neither the driver nor a task holds more
    than one block of it, however large the set.
    """
    texts = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for i in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).sort("item_id", "text")
        rows = [(r["item_id"], r["text"].encode()) for r in part.collect()]
        if rows:
            yield rows


def hashed_sample(df: DataFrame, row_id: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, those with the least hashes of their id.

    Rows that cannot be among them are left out where they are, so that what travels does not grow with the tasks.
    """
    order, share = F.xxhash64(row_id), 1.1 * (rows + 100) / max(df.count(), 1)
    some = df.where(order < int(-2 ** 63 + share * 2 ** 64)) if share < 1 else df
    return some.orderBy(order, row_id).limit(rows)


def tiled(df: DataFrame, row_id: str, blocks: Column) -> DataFrame:
    """Deal every row into one of ``blocks`` blocks of its group and copy it to the block's tiles.

    Adds ``home`` (the row's block) and the tile's two blocks ``p`` <= ``q``.
    """
    return (df.withColumn("n_blocks", blocks.cast("int"))
            .withColumn("home", F.pmod(F.xxhash64(row_id, F.lit(7)), F.col("n_blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .withColumn("p", F.least("home", "other")).withColumn("q", F.greatest("home", "other"))
            .drop("n_blocks", "other"))


def in_groups(df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``work`` to every group of ``keys``, streaming through sorted partitions.

    Thousands of small groups share one Arrow batch, which spares the cost of a
    Python call with its own data frame per group. A task holds one batch and one group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def ended(parts):
            out = work(pa.concat_tables(parts).combine_chunks())
            return out.to_batches() if out is not None and out.num_rows else []

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            new = np.zeros(rows.num_rows, bool)
            for k in keys:
                codes = batch.column(k).to_numpy(zero_copy_only=False)
                new[1:] |= codes[1:] != codes[:-1]
            new[0] = bool(held) and any(held[-1][k][-1] != rows[k][0] for k in keys)
            at = 0
            for cut in np.flatnonzero(new):
                yield from ended([*held, rows.slice(at, cut - at)] if cut > at else held)
                held, at = [], cut
            held.append(rows.slice(at))
        if held:
            yield from ended(held)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def spanning_tree(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` rows, the first row of its component.

    ``linked(row, others)`` tells which of the others are linked with the row.
    Only rows not reached yet are compared, so a dense group costs little more
    than one comparison per row, and still no link that joins two parts is missed.
    """
    root, free = np.arange(size), np.arange(size)
    while free.size:
        first, free = free[0], free[1:]
        queue = [first]
        while queue and free.size:
            hit = linked(queue.pop(), free)
            root[free[hit]] = first
            queue.extend(free[hit])
            free = free[~hit]
    return root


def components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that has an edge: columns ``id`` and ``root``.

    ``edges`` has the columns ``a`` and ``b``. Alternates two steps that hang the
    neighbours of each id under the smallest of them, until nothing changes; the
    number of rounds grows with the logarithm of the longest path. Every round is
    stored in the shared checkpoint folder. Ids with very many neighbours are
    aggregated before the shuffle and joined with a single row.
    """
    spark, before = edges.sparkSession, None
    now = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        state = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("h")).first()
        if state == before or not state["n"]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(low, "a")
        now = stage(low.select("a", F.col("m").alias("b")).union(
            joined.where("b <> m").select("b", "m")).distinct())


def with_ids(df: DataFrame, ids: DataFrame, key: str, how: str = "inner", broadcast_rows: int = 1_000_000) -> DataFrame:
    """Join wide rows with a narrow table on ``key``.

    Up to ``broadcast_rows`` rows of ``ids`` (some 16 MB) travel to the scan, so that the wide
    rows need no shuffle; more are joined by a shuffle. The columns of ``df`` come first, in their order.
    """
    ids = stage(ids)
    joined = df.join(F.broadcast(ids) if ids.count() <= broadcast_rows else ids, key, how)
    more = [c for c in ids.columns if c != key] if how == "inner" else []
    return joined.select(*(f"`{c}`" for c in [*df.columns, *more]))
