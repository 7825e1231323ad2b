"""Mixing of sources to target weights by Sainte-Laguë apportionment of words."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kappaflow.llm.blocks import table
from kappaflow.session import stage

SHARDS = 64


def cycled_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating, over the sources by code point, null last."""
    return {s: i % 3 + 1 for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def targets(sizes: dict[Hashable, int], weights: dict[Hashable, float], most: float) -> dict[Hashable, float]:
    """Share the total of all sizes by weight; what exceeds ``most`` times a size goes to the others by weight."""
    out, free, left = {s: 0.0 for s in sizes}, {s for s in sizes if weights[s] > 0}, float(sum(sizes.values()))
    while free:
        level = left / sum(weights[s] for s in sorted(free, key=str))
        full = {s for s in free if level * weights[s] > most * sizes[s]}
        for s in full or free:
            out[s] = float(most * sizes[s]) if full else level * weights[s]
        if not full:
            break
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return out


def apportioned(shares: dict[Hashable, float], seats: int, limits: dict[Hashable, int]) -> dict[Hashable, int]:
    """Whole seats for each party: seat after seat goes to the highest quotient share / (2 held + 1).

    Rounding the shares by a divisor that cannot give out too many is a stage of the same
    sequence, so only the last few seats are dealt one by one. A party at its limit leaves.
    """
    out, left = {k: 0 for k in shares}, seats
    free = [k for k in shares if shares[k] > 0 and limits[k] > 0]
    while free and left > 0:
        total = sum(shares[k] for k in free)
        sure = max(0.0, left - len(free) / 2)
        held = {k: int(shares[k] * sure / total + 0.5) for k in free}
        heap = [(-shares[k] / (2 * held[k] + 1), i, k) for i, k in enumerate(free)]
        heapq.heapify(heap)
        for _ in range(left - sum(held.values())):
            _, i, k = heap[0]
            held[k] += 1
            heapq.heapreplace(heap, (-shares[k] / (2 * held[k] + 1), i, k))
        full = [k for k in free if held[k] >= limits[k]]
        for k in full or free:
            out[k] = limits[k] if full else held[k]
        if not full:
            break
        left -= sum(limits[k] for k in full)
        free = [k for k in free if k not in set(full)]
    return out


def mixed_sources(docs: DataFrame, weights: Callable[[list[str | None]], dict[str | None, float]] = cycled_weights,
                  most: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document a mix takes whose sources hold their target shares.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``weights`` gets the list of sources, null
    included, and returns a weight for each; so there is one driver row per source and shard.
    Each source's documents are dealt into ``SHARDS`` shards and ordered by a seeded hash. The shards
    lie end to end, and the source's quota is taken from a seeded first word on, round and round.
    So sources of any size get their quota to the word, and those at the limit are taken in full.
    No document is taken more than ``most`` times.

    Returns ``doc_id``, ``size`` (words; null or empty text: 0), ``source_size``, ``target`` and ``taken``
    (words, repeats counted). The same input, weights and seed give the same mix. Documents without
    words are never taken; an empty table gives an empty result.
    """
    cells = stage(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SHARDS)).cast("int").alias("shard")))
    held = {(r["source"], r["shard"]): r["n"] for r in cells.groupBy("source", "shard").agg(F.sum("size").alias("n")).collect()}
    sizes: dict[str | None, int] = {}
    for (source, _), n in held.items():
        sizes[source] = sizes.get(source, 0) + n
    sizes = {s: sizes[s] for s in sorted(sizes, key=lambda s: (s is None, s or ""))}
    goal = targets(sizes, weights(list(sizes)), most)
    full = {s: most * n for s, n in sizes.items() if goal[s] == most * n}
    free = {s: goal[s] for s in sizes if s not in full}
    quota = full | apportioned(free, sum(sizes.values()) - sum(full.values()), {s: most * sizes[s] for s in free})
    plan = []
    for source, n in sizes.items():
        before = 0
        for shard in range(SHARDS):
            if (source, shard) in held:
                plan.append((source, shard, n, goal[source], before, quota[source]))
                before += held[source, shard]
    quotas = docs.sparkSession.createDataFrame(
        plan, "to_source string, to_shard int, source_size long, target double, before long, quota long")

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = (cells.withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .join(quotas, F.col("source").eqNullSafe(F.col("to_source")) & (F.col("shard") == F.col("to_shard"))))
    first = F.expr(f"pmod(xxhash64(source, {seed}), greatest(1, source_size))")
    part = (placed.withColumn("start", F.col("start") + F.col("before")).withColumn("first", first)
            .withColumn("rest", F.expr("if(source_size = 0, 0, quota % source_size)")))
    overlap = "greatest(0, least(start + size, first + rest - {0}) - greatest(start, first - {0}))"
    return part.select("doc_id", "size", "source_size", "target", F.expr(
        f"if(source_size = 0, 0, quota div source_size * size + {overlap.format(0)} + {overlap.format('source_size')})").cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of the whole ``documents`` table with cycled source weights."""
    return mixed_sources(table(spark, data_dir, "documents"))
