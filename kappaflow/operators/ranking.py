"""Exact ranks and quantiles per group without a single-partition sort.

A plain ``Window.partitionBy(group).orderBy(score)`` puts a whole group --
possibly a third of all rows -- into one task. Instead:

1. rows are counted per distinct (group, score) value (partial aggregation);
2. approximate quantiles of the distinct values cut each group into range
   buckets (the edges only affect balance, never the result);
3. bucket totals give each bucket's offset (a table of groups x buckets);
4. a window sorts within (group, bucket) only.

The result is the exact number of rows strictly below each distinct score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kappaflow.session import stage

_G = "__g"
DEFAULT_BUCKETS = 256
#: Even ranges of values per group, of which quantiles rank only those that hold a wanted position.
QUANTILE_BINS = 1024


def _keys(groups):
    return list(groups) if groups else [_G]


def distinct_ranks(df: DataFrame, groups, score: str, buckets: int = DEFAULT_BUCKETS,
                   weight: str | None = None):
    """Per distinct (group, score): cnt, below (rows strictly lower), n, bucket.

    Returns (ranks, bucket_offsets): ``bucket_offsets`` has one row per
    (group, bucket) with ``offset`` and ``bcnt``; it is small.
    """
    keys = _keys(groups)
    base = df if groups else df.withColumn(_G, F.lit(0))
    cnt = F.sum(weight) if weight else F.count(F.lit(1))
    # The value counts feed three branches below; store them once.
    vc = stage(base.groupBy(*keys, score).agg(cnt.cast("bigint").alias("cnt")))
    probs = [i / buckets for i in range(1, buckets)]
    edges = vc.groupBy(*keys).agg(
        F.percentile_approx(score, probs, 10000).alias("edges"),
        F.sum("cnt").alias("n"))
    sc = F.col(score)
    tagged = (vc.join(edges, keys)
              .withColumn("bucket", F.size(F.filter("edges", lambda e: e < sc)))
              .drop("edges"))
    totals = tagged.groupBy(*keys, "bucket").agg(F.sum("cnt").alias("bcnt"))
    w_off = (Window.partitionBy(*keys).orderBy("bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.withColumn("offset", F.coalesce(F.sum("bcnt").over(w_off), F.lit(0)).cast("bigint"))
    w_in = (Window.partitionBy(*keys, "bucket").orderBy(score)
            .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (tagged.withColumn("local", F.coalesce(F.sum("cnt").over(w_in), F.lit(0)))
             .join(offsets.select(*keys, "bucket", "offset"), keys + ["bucket"])
             .withColumn("below", (F.col("offset") + F.col("local")).cast("bigint"))
             .drop("local", "offset"))
    return ranks, offsets


def percentile_rank(df: DataFrame, groups, score: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``below``, ``ties``, ``n`` and ``pct`` = (below + (ties + 1) / 2) / n."""
    keys = _keys(groups)
    ranks, _ = distinct_ranks(df, groups, score, buckets)
    base = df if groups else df.withColumn(_G, F.lit(0))
    out = (base.join(ranks.select(*keys, score, "below", F.col("cnt").alias("ties"), "n"),
                     keys + [score])
           .withColumn("pct", (F.col("below") + (F.col("ties") + 1) / 2.0) / F.col("n")))
    return out if groups else out.drop(_G)


def _binned(rows: DataFrame, keys, score: str) -> DataFrame:
    """Add ``__bin``, the even range between the group's least and greatest value in which a score lies."""
    # Stored, so that its measured size decides whether it is broadcast.
    bounds = stage(rows.groupBy(*keys).agg(F.min(score).cast("double").alias("__lo"), F.max(score).cast("double").alias("__hi")))
    width = F.col("__hi") - F.col("__lo")
    place = F.when((width > 0) & (width < float("inf")), F.floor((F.col(score) - F.col("__lo")) / width * QUANTILE_BINS))
    return rows.join(bounds, keys).withColumn("__bin", F.coalesce(place, F.lit(0)).cast("int")).drop("__lo", "__hi")


def exact_quantiles(df: DataFrame, groups, score: str, qs, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linearly interpolated quantiles: one row per group and q with ``value``.

    With sorted values x0..x(n-1) and h = q (n - 1):
    value = x(floor h) + (h - floor h) (x(ceil h) - x(floor h)).

    Rows are first counted in even ranges of values. Only the ranges that hold a wanted position are ranked.
    """
    keys = _keys(groups)
    base = (df if groups else df.withColumn(_G, F.lit(0))).select(*keys, score)
    binned = _binned(base, keys, score)
    # Groups x ranges: small, whatever the number of rows.
    counts = stage(binned.groupBy(*keys, "__bin").agg(F.count(F.lit(1)).alias("bcnt")))
    before = Window.partitionBy(*keys).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.withColumn("offset", F.coalesce(F.sum("bcnt").over(before), F.lit(0)))
    sizes = counts.groupBy(*keys).agg(F.sum("bcnt").alias("n"))
    wanted = sizes.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
    wanted = (wanted.withColumn("h", F.col("q") * (F.col("n") - 1))
              .withColumn("lo", F.floor("h").cast("bigint"))
              .withColumn("hi", F.ceil("h").cast("bigint"))
              .withColumn("frac", F.col("h") - F.col("lo")))
    pos = wanted.select(*keys, "q", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo").alias("j")),
        F.struct(F.lit("hi").alias("end"), F.col("hi").alias("j")))).alias("p")) \
        .select(*keys, "q", "p.end", "p.j")
    held = (F.col("offset") <= F.col("j")) & (F.col("j") < F.col("offset") + F.col("bcnt"))
    used = ranges.join(pos.select(*keys, "j").distinct(), keys).filter(held).select(*keys, "__bin", "offset", "bcnt").distinct()
    used = stage(used.withColumn("skipped", F.col("offset") - F.coalesce(F.sum("bcnt").over(before), F.lit(0))))
    # Positions among the rows of the used ranges only.
    pos = pos.join(used, keys).filter(held).select(*keys, "q", "end", (F.col("j") - F.col("skipped")).alias("j"))
    near = binned.join(used.select(*keys, "__bin"), [*keys, "__bin"], "left_semi")
    ranks, offsets = distinct_ranks(near, keys, score, buckets)
    # Which bucket holds position j: a join of two small tables.
    located = (pos.join(offsets, keys)
               .filter((F.col("offset") <= F.col("j")) & (F.col("j") < F.col("offset") + F.col("bcnt")))
               .select(*keys, "q", "end", "j", "bucket"))
    found = (located.join(ranks, keys + ["bucket"])
             .filter((F.col("below") <= F.col("j")) & (F.col("j") < F.col("below") + F.col("cnt")))
             .groupBy(*keys, "q").pivot("end", ["lo", "hi"]).agg(F.first(score)))
    out = (wanted.select(*keys, "q", "frac").join(found, keys + ["q"])
           .withColumn("value", F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo")))
           .select(*keys, "q", "value"))
    return out if groups else out.drop(_G)


def approx_quantiles(df: DataFrame, groups, score: str, qs, accuracy: int = 100000) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: rank error about n / accuracy."""
    keys = list(groups)
    agg = df.groupBy(*keys).agg(F.percentile_approx(score, [float(q) for q in qs], accuracy).alias("v"))
    return (agg.select(*keys, F.posexplode("v").alias("i", "value"))
            .withColumn("q", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1))
            .select(*keys, "q", "value"))
