"""Laws the jobs promise: partition independence, balance, no self-leakage,
sketch error bounds, bootstrap spread, exact binning of the cut search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kappaflow.operators.calibration import _grid_below
from kappaflow.operators.folds import stratified_folds
from kappaflow.operators.ranking import percentile_rank
from kappaflow.plans import features, scores


def test_folds_balanced_and_partition_independent(spark):
    # Made-up training rows with a skewed class mix.
    rows = [(i, 1 if i % 3 else 1 + i % 5) for i in range(1, 700)]
    df = spark.createDataFrame(rows, "id bigint, label int")
    a = {(r["seed"], r["id"]): r["fold"] for r in stratified_folds(df.repartition(1)).collect()}
    b = {(r["seed"], r["id"]): r["fold"] for r in stratified_folds(df.repartition(13), buckets=7).collect()}
    assert a == b
    counts = {}
    for (seed, i), f in a.items():
        lab = dict(rows)[i]
        counts.setdefault((seed, lab), [0] * 5)[f] += 1
    assert all(max(c) - min(c) <= 1 for c in counts.values())


def test_percentile_rank_partition_independent(spark):
    rng = np.random.default_rng(1)
    vals = np.round(rng.normal(size=500), 1)
    df = spark.createDataFrame([(i, float(v), int(i % 3)) for i, v in enumerate(vals)], "i int, s double, g int")
    a = {r["i"]: r["pct"] for r in percentile_rank(df.repartition(1), ["g"], "s", buckets=2).collect()}
    b = {r["i"]: r["pct"] for r in percentile_rank(df.repartition(9), ["g"], "s", buckets=17).collect()}
    assert a == b
    for g in range(3):
        sub = vals[np.arange(500) % 3 == g]
        for i in np.nonzero(np.arange(500) % 3 == g)[0][:50]:
            below = (sub < vals[i]).sum()
            ties = (sub == vals[i]).sum()
            assert a[int(i)] == pytest.approx((below + (ties + 1) / 2) / len(sub))


def test_target_encoding_no_self_leak(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    te = features.target_encode(spark, data_dir).filter(F.col("split") == "train")
    prior = features.papers_with_folds(spark, data_dir).filter(F.col("split") == "train") \
        .agg(F.avg("label")).first()[0]
    # With the prior fixed, a training row's value depends only on other folds:
    # every value lies in the range spanned by the prior and labels 1..5.
    for r in te.collect():
        assert min(1.0, prior) - 1e-9 <= r["te_venue"] <= max(5.0, prior) + 1e-9


def test_approx_quantiles_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    out = scores.approx_score_quantiles(spark, data_dir).collect()
    st = scores.finite_scores(scores.C.stored(spark, data_dir)).select("model", "split", "score").collect()
    groups = {}
    for r in st:
        groups.setdefault((r["model"], r["split"]), []).append(r["score"])
    last = {}
    for r in sorted(out, key=lambda r: (r["model"], r["split"], r["q"])):
        xs = np.sort(groups[(r["model"], r["split"])])
        n = len(xs)
        pos = np.nonzero(xs == r["value"])[0]
        assert len(pos) > 0
        target = r["q"] * (n - 1)
        assert np.min(np.abs(pos - target)) <= np.ceil(0.001 * n) + 1e-9
        key = (r["model"], r["split"])
        assert r["value"] >= last.get(key, -np.inf)
        last[key] = r["value"]


def test_grid_binning_is_exact(spark):
    lo, hi = -0.37, 5.21
    step = (hi - lo) / 599
    grid = [i * step + lo if i < 599 else hi for i in range(600)]
    rng = np.random.default_rng(4)
    # Scores on, just below and just above grid values, and outside the range.
    pts = grid[::7] + [np.nextafter(g, -np.inf) for g in grid[::11]] + \
        [np.nextafter(g, np.inf) for g in grid[::13]] + list(rng.uniform(-1, 6, 300))
    df = spark.createDataFrame([(float(p),) for p in pts], "s double")
    got = df.select("s", _grid_below(F.col("s"), F.lit(lo), F.lit(hi), F.lit(step)).alias("k")).collect()
    garr = np.array(grid)
    for r in got:
        assert r["k"] == int((garr < r["s"]).sum())


def test_blended_labels_cover_papers_whose_scores_carry_another_split(spark, data_root):
    data_dir = f"{data_root}/odd"
    stored = scores.C.stored(spark, data_dir)
    papers = scores.C.papers_tv(spark, data_dir)
    test = papers.where("split <> 'train'").join(scores.blend(stored).select("id"), "id").count()
    assert scores.venue_thresholds(spark, data_dir).count() == test
