"""Keyed comparison of a stored artifact with a fresh recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_keyed(saved: DataFrame, fresh: DataFrame, keys, cols) -> DataFrame:
    """One-row check table of two keyed tables.

    n_saved / n_fresh: rows per side; only_saved / only_fresh: keys on one side
    only; diff_<col>: common keys whose values differ (nulls compare equal);
    passed: no one-sided key and no difference.
    """
    keys, cols = list(keys), list(cols)
    s = saved.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in cols]).withColumn("__s", F.lit(True))
    f = fresh.select(*keys, *[F.col(c).alias(f"__f_{c}") for c in cols]).withColumn("__f", F.lit(True))
    j = s.join(f, keys, "full")
    both = F.col("__s").isNotNull() & F.col("__f").isNotNull()
    aggs = [F.count_if(F.col("__s").isNotNull()).alias("n_saved"),
            F.count_if(F.col("__f").isNotNull()).alias("n_fresh"),
            F.count_if(F.col("__f").isNull()).alias("only_saved"),
            F.count_if(F.col("__s").isNull()).alias("only_fresh")]
    aggs += [F.count_if(both & ~F.col(f"__s_{c}").eqNullSafe(F.col(f"__f_{c}"))).alias(f"diff_{c}") for c in cols]
    out = j.agg(*aggs)
    ok = (F.col("only_saved") == 0) & (F.col("only_fresh") == 0)
    for c in cols:
        ok = ok & (F.col(f"diff_{c}") == 0)
    return out.withColumn("passed", ok)
