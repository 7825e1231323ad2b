"""Turning continuous scores into labels 1..5.

* ``cut_label``        -- fixed cut points.
* ``rank_calibrate``   -- labels by rank so class shares follow a target.
* ``tune_cuts``        -- coordinate search of four cuts maximizing QWK.

The cut search never moves rows to Python: every candidate cut is one of at
most 616 known values per group (a 600-point grid plus 16 start quantiles),
so a (bin x label) histogram computed by Spark determines the confusion
matrix of every candidate exactly. Only the histogram -- bounded by
617 x classes rows per group -- enters ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kappaflow.operators.ranking import distinct_ranks, exact_quantiles
from kappaflow.session import stage

DEFAULT_CUTS = [1.5, 2.5, 3.5, 4.5]
# Start quantiles of the cut search, one set of four per start.
SEARCH_STARTS = [
    [0.30, 0.50, 0.70, 0.85],
    [0.35, 0.55, 0.73, 0.88],
    [0.36, 0.57, 0.74, 0.89],
    [0.38, 0.60, 0.76, 0.90],
]
START_QS = sorted({q for s in SEARCH_STARTS for q in s})
GRID_SIZE = 600
SEARCH_ROUNDS = 5
# Class shares of the best public submission, used as a fixed calibration target.
WINNING_SHARES = [0.409, 0.174, 0.159, 0.094, 0.163]


def cut_label(score: Column, cuts, inclusive: bool = False) -> Column:
    """1 + number of cuts below the score (at or below when ``inclusive``)."""
    if isinstance(cuts, Column):
        arr = F.array_sort(cuts)
    else:
        arr = F.array(*[F.lit(float(c)) for c in sorted(cuts)])
    if inclusive:
        return (1 + F.size(F.filter(arr, lambda c: c <= score))).cast("int")
    return (1 + F.size(F.filter(arr, lambda c: c < score))).cast("int")


def round_clip(score: Column, lo: int = 1, hi: int = 5) -> Column:
    """Round half to even, then clip to lo..hi."""
    return F.least(F.greatest(F.bround(score, 0), F.lit(float(lo))), F.lit(float(hi))).cast("int")


# ---------------------------------------------------------------- rank rule

def counts_target(counts: DataFrame, label: str = "label", n: str = "n", classes: int = 5) -> DataFrame:
    """One-row table (``__k``, cum: cumulative counts of classes 1..k-1, total)."""
    agg = counts.agg(*[F.sum(F.when(F.col(label) <= k, F.col(n)).otherwise(0)).cast("decimal(38,0)")
                       .alias(f"c{k}") for k in range(1, classes)],
                     F.sum(n).cast("decimal(38,0)").alias("total"))
    return agg.select(F.lit(0).alias("__k"),
                      F.array(*[F.coalesce(F.col(f"c{k}"), F.lit(0).cast("decimal(38,0)"))
                                for k in range(1, classes)]).alias("cum"),
                      F.coalesce("total", F.lit(0).cast("decimal(38,0)")).alias("total"))


def rank_labels(df: DataFrame, groups, score: str, targets: list, classes: int = 5,
                buckets: int = 256) -> DataFrame:
    """Add ``labels``, an array with one label per target, from a single ranking of the rows.

    Within each group, rank r = (below + (ties + 1) / 2) / n and label =
    min(classes, 1 + number of k < classes with cumulative share <= r).
    A target is either a one-row table from ``counts_target`` (compared
    exactly in integers) or a list of shares (running sums compared as doubles,
    not renormalized).
    """
    groups = list(groups) if groups else []
    keys = groups or ["__g"]
    base = df if groups else df.withColumn("__g", F.lit(0))
    ranks, _ = distinct_ranks(base, keys, score, buckets)
    ranks = ranks.select(*keys, score, "below", "cnt", "n", F.lit(0).alias("__k"))
    exact = lambda c: c.cast("decimal(38,0)")
    rank = (F.col("below") + (F.col("cnt") + 1) / 2.0) / F.col("n")
    labels = []
    for i, target in enumerate(targets):
        if isinstance(target, DataFrame):
            name = f"__t{i}"
            ranks = ranks.join(F.broadcast(target.select("__k", F.struct("cum", "total").alias(name))), "__k")  # one row
            reached = F.filter(F.col(name)["cum"], lambda c: 2 * c * exact(F.col("n"))
                               <= exact(2 * F.col("below") + F.col("cnt") + 1) * F.col(name)["total"])
        else:
            sums = np.cumsum(np.asarray(target, dtype=float))[: classes - 1]
            reached = F.filter(F.array(*[F.lit(float(c)) for c in sums]), lambda c: c <= rank)
        labels.append(F.least(F.lit(classes), 1 + F.size(reached)).cast("int"))
    out = base.join(ranks.select(*keys, score, F.array(*labels).alias("labels")), keys + [score])
    return out if groups else out.drop("__g")


def rank_calibrate(df: DataFrame, groups, score: str, target: DataFrame | list,
                   classes: int = 5, buckets: int = 256) -> DataFrame:
    """Add ``label``: the rank label of one target (see ``rank_labels``)."""
    return (rank_labels(df, groups, score, [target], classes, buckets)
            .withColumn("label", F.col("labels")[0]).drop("labels"))


def blend_shares(winning, tv, w: float):
    raw = [w * a + (1 - w) * b for a, b in zip(winning, tv)]
    s = sum(raw)
    return [x / s for x in raw]


# ---------------------------------------------------------------- cut search

_RESULT = T.StructType([
    T.StructField("cut1", T.DoubleType()), T.StructField("cut2", T.DoubleType()),
    T.StructField("cut3", T.DoubleType()), T.StructField("cut4", T.DoubleType()),
    T.StructField("qwk", T.DoubleType()),
])


def _search_fn(group_cols):
    """Build the per-group search over a (bin, label, count) histogram."""

    def qwk_batch(conf, avals, classes_all):
        # conf: (B, A, P) counts; rows actual values avals, cols predicted 1..P.
        b_sz, a_sz, p_sz = conf.shape
        rows = conf.sum(axis=2)            # (B, A)
        cols = conf.sum(axis=1)            # (B, P)
        present = np.zeros((b_sz, len(classes_all)), dtype=bool)
        a_idx = np.searchsorted(classes_all, avals)
        p_idx = np.searchsorted(classes_all, np.arange(1, p_sz + 1))
        present[:, a_idx] |= rows > 0
        present[:, p_idx] |= cols > 0
        pos = np.cumsum(present, axis=1) - 1.0
        pa = pos[:, a_idx]                 # (B, A)
        pb = pos[:, p_idx]                 # (B, P)
        n = conf.sum(axis=(1, 2)).astype(float)
        diff = pa[:, :, None] - pb[:, None, :]
        sd = (conf * diff * diff).sum(axis=(1, 2))
        sq = (rows * pa * pa).sum(axis=1) + (cols * pb * pb).sum(axis=1)
        sa = (rows * pa).sum(axis=1)
        sb = (cols * pb).sum(axis=1)
        den = n * sq - 2.0 * sa * sb
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(den != 0, 1.0 - n * sd / den, np.nan)

    def run(hist: pd.DataFrame, params: pd.DataFrame) -> pd.DataFrame:
        key_vals = params.iloc[0][group_cols].tolist() if len(params) else []
        p = params.iloc[0]
        cands = np.asarray(p["cands"], dtype=float)
        starts = [np.asarray(s, dtype=float) for s in p["starts"]]
        grid = np.asarray(p["grid"], dtype=float)
        n_classes = int(p["n_classes"])
        avals = np.sort(hist["label"].unique().astype(int))
        classes_all = np.union1d(avals, np.arange(1, n_classes + 1))
        m = len(cands)
        # cum[B, a] = rows of actual value a in bins < B (bins 0..m).
        counts = np.zeros((m + 2, len(avals)))
        a_pos = np.searchsorted(avals, hist["label"].astype(int).to_numpy())
        np.add.at(counts, (hist["bin"].astype(int).to_numpy() + 1, a_pos), hist["cnt"].to_numpy())
        cum = np.cumsum(counts, axis=0)    # cum[j + 1] = rows in bins <= j
        grid_idx = np.searchsorted(cands, grid)

        def conf_for(cut_idx):
            # cut_idx: (B, 4) sorted candidate indices. Label of bin B is
            # 1 + #{cuts with index < B}: class k holds bins (j_{k-1}, j_k].
            b_sz = cut_idx.shape[0]
            edges = np.concatenate([np.full((b_sz, 1), -1), cut_idx,
                                    np.full((b_sz, 1), m)], axis=1)
            upto = cum[edges + 1]          # (B, 6, A): rows in bins <= edge
            conf = upto[:, 1:, :] - upto[:, :-1, :]   # (B, 5, A)
            return np.transpose(conf, (0, 2, 1))

        def evaluate(cut_idx):
            return qwk_batch(conf_for(cut_idx), avals, classes_all)

        best_score, best_cuts = -1.0, None
        for start in starts:
            thr = np.sort(np.searchsorted(cands, start))
            local = evaluate(thr[None, :])[0]
            for _ in range(SEARCH_ROUNDS):
                improved = False
                for i in range(4):
                    g = 0
                    while g < len(grid_idx):
                        cand = np.repeat(thr[None, :], len(grid_idx) - g, axis=0)
                        cand[:, i] = grid_idx[g:]
                        cand = np.sort(cand, axis=1)
                        ok = np.all(np.diff(cand, axis=1) > 0, axis=1)
                        scores = evaluate(cand)
                        better = ok & (scores > local)
                        if not better.any():
                            break
                        first = int(np.argmax(better))
                        local = scores[first]
                        thr = cand[first]
                        improved = True
                        g = g + first + 1
                if not improved:
                    break
            if local > best_score:
                best_score, best_cuts = local, thr.copy()
        if best_cuts is None:
            best_cuts = np.sort(np.searchsorted(cands, starts[0]))
            best_score = evaluate(best_cuts[None, :])[0]
        vals = cands[best_cuts]
        row = dict(zip(group_cols, key_vals))
        row.update(cut1=vals[0], cut2=vals[1], cut3=vals[2], cut4=vals[3],
                   qwk=None if np.isnan(best_score) else float(best_score))
        return pd.DataFrame([row])

    return run


def search_inputs(df: DataFrame, groups, label: str, score: str, n_classes: int = 5):
    """(params per group, histogram per group, bin, label) for the cut search."""
    keys = list(groups)
    quants = exact_quantiles(df, keys, score, START_QS)
    qmap = quants.groupBy(*keys).agg(F.map_from_entries(
        F.collect_list(F.struct(F.col("q").cast("string"), "value"))).alias("qv"))
    stats = df.groupBy(*keys).agg(F.min(score).alias("mn"), F.max(score).alias("mx"))
    step_div = GRID_SIZE - 1
    params = (stats.join(qmap, keys)
              .withColumn("lo", F.col("mn") - 0.1).withColumn("hi", F.col("mx") + 0.1)
              .withColumn("step", (F.col("hi") - F.col("lo")) / step_div)
              .withColumn("starts", F.array(*[
                  F.array(*[F.col("qv")[F.lit(str(q))] for q in s]) for s in SEARCH_STARTS])))
    # Stored without the grid, so that its measured size decides whether it is broadcast to the rows.
    params = (stage(params.select(*keys, "lo", "hi", "step", "starts"))
              .withColumn("grid", F.transform(
                  F.sequence(F.lit(0), F.lit(step_div)),
                  lambda i: F.when(i == step_div, F.col("hi"))
                  .otherwise(i.cast("double") * F.col("step") + F.col("lo"))))
              .withColumn("cands", F.array_sort(F.array_distinct(
                  F.concat("grid", F.flatten("starts")))))
              .withColumn("extra", F.array_except(F.array_distinct(F.flatten("starts")), F.col("grid")))
              .withColumn("n_classes", F.lit(n_classes))
              .select(*[F.col(k).alias(k) for k in keys], "grid", "cands", "starts", "n_classes",
                      "lo", "hi", "step", "extra"))
    sc = F.col(score)
    # bin = number of candidates strictly below the score: grid values counted by
    # arithmetic and checked against the exact grid values, plus the few start
    # quantiles that are not grid values.
    binned = (df.join(params.select(*keys, "lo", "hi", "step", "extra"), keys)
              .withColumn("bin", _grid_below(sc, F.col("lo"), F.col("hi"), F.col("step"))
                          + F.size(F.filter("extra", lambda c: c < sc)))
              .groupBy(*keys, "bin", F.col(label).alias("label"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    return params, binned


def _grid_below(s: Column, lo: Column, hi: Column, step: Column) -> Column:
    """Number of grid values (lo + i * step for i < 599, then hi) strictly below ``s``.

    An arithmetic estimate is corrected against the grid values themselves,
    computed exactly as the grid is, so the count is exact.
    """
    last = GRID_SIZE - 1

    def value(i):
        return F.when(i >= last, hi).otherwise(i.cast("double") * step + lo)

    k = F.least(F.greatest(F.ceil((s - lo) / step), F.lit(0)), F.lit(GRID_SIZE)).cast("int")
    for _ in range(2):
        k = (F.when((k > 0) & (value(k - 1) >= s), k - 1)
             .when((k < GRID_SIZE) & (value(k) < s), k + 1)
             .otherwise(k))
    return k


def tune_cuts(df: DataFrame, groups, label: str, score: str, n_classes: int = 5) -> DataFrame:
    """Per group: the four cuts (cut1..cut4) of the coordinate search and their QWK."""
    keys = list(groups)
    # The rows feed the quantiles, the grid bounds and the histogram: store once.
    df = stage(df.select(*keys, label, score))
    params, hist = search_inputs(df, keys, label, score, n_classes)
    schema = T.StructType([df.schema[k] for k in keys] + _RESULT.fields)
    fn = _search_fn(keys)
    # The histograms are a few kilobytes but each search costs CPU time: spread
    # the groups over a fixed number of partitions so that adaptive execution
    # does not fold them into one task.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hist = hist.repartition(n, *keys)
    params = params.repartition(n, *keys)
    return hist.groupBy(*keys).cogroup(params.groupBy(*keys)).applyInPandas(fn, schema)
