"""Stratified, seeded fold assignment that does not depend on partitioning.

Within a (seed, label) class, rows are ordered by (md5('<seed>:<id>'), id)
and numbered from 1; fold = (number - 1) mod k. The MD5 prefix is uniform,
so fixed hash-range buckets split each class evenly: bucket sizes give
offsets, and the numbering window runs within (seed, label, bucket) only --
no class, however large, lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEEDS = [42, 123, 456, 789, 1234]
BASE_SEED = 42
K = 5
HASH_BUCKETS = 4096


def stratified_folds(train: DataFrame, seeds=None, k: int = K, label: str = "label",
                     buckets: int = HASH_BUCKETS) -> DataFrame:
    """(seed, id, label, fold) for every training row and seed."""
    seeds = list(seeds) if seeds is not None else DEFAULT_SEEDS
    rows = (train.select("id", label)
            .withColumn("seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))
            .withColumn("h", F.md5(F.concat(F.col("seed").cast("string"), F.lit(":"),
                                            F.col("id").cast("string"))))
            # The first four hex digits give 65,536 equal hash ranges, grouped
            # into ``buckets`` consecutive ranges (order-preserving).
            .withColumn("bucket", F.floor(F.conv(F.substring("h", 1, 4), 16, 10).cast("bigint")
                                          * buckets / 65536).cast("int")))
    keys = ["seed", label]
    totals = rows.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("bcnt"))
    w_off = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("bcnt").over(w_off), F.lit(0)))
    w_in = Window.partitionBy(*keys, "bucket").orderBy("h", "id")
    numbered = (rows.withColumn("local", F.row_number().over(w_in))
                .join(offsets.select(*keys, "bucket", "offset"), keys + ["bucket"]))
    return numbered.select(
        F.col("seed").cast("int").alias("seed"), "id", F.col(label).cast("int").alias("label"),
        ((F.col("offset") + F.col("local") - 1) % k).cast("int").alias("fold"))


def base_folds(train: DataFrame) -> DataFrame:
    """(id, fold) with the base seed."""
    return stratified_folds(train, [BASE_SEED]).select("id", "fold")
