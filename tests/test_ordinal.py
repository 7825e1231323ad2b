"""Ordinal stack, implied class mix, error slices and learning curve against plain statements of the same."""

from collections import defaultdict

import numpy as np
import pytest
from kappaflow.operators.ordinal import implied_mix
from kappaflow.plans import ordinal
from kappaflow.plans.features import papers_with_folds
from kappaflow.plans.ordinal import PENALTY, error_slices, ordinal_probabilities


def probabilities(x, w, cuts):
    below = 1 / (1 + np.exp((x @ w)[:, None] - np.append(cuts, np.inf)))
    return np.diff(below, axis=1, prepend=0)


@pytest.mark.parametrize("labels", [[1, 2, 3, 4, 5], [2, 3, 5], [4]])
def test_probabilities_come_from_the_best_cumulative_model(spark, labels):
    """Plain gradient descent on the other folds ends at the same probabilities; absent classes get none."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(90, 2)) * [1, 5] + [0, 3]
    y = np.array(labels)[np.clip((x[:, 0] + rng.normal(size=90) + 1.5) * len(labels) / 3, 0, len(labels) - 1).astype(int)]
    fold = np.arange(90) % 5
    rows = spark.createDataFrame([(i, "train" if i < 80 else "public", int(y[i]) if i < 80 else None, x[i].tolist()) for i in range(90)],
                                 "id long, split string, label int, x array<double>")
    folds = spark.createDataFrame([(i, int(fold[i])) for i in range(80)], "id long, fold int")
    got = {r["id"]: r["p"] for r in ordinal_probabilities(rows, folds).collect()}
    of_test = []
    for f in range(5):
        fit = np.flatnonzero((fold != f) & (np.arange(90) < 80))
        z = (x - x[fit].mean(0)) / x[fit].std(0)
        place, m = np.searchsorted(labels, y), len(labels)
        assert set(y[fit]) == set(labels)

        def loss(c):
            return PENALTY * c[:2] @ c[:2] - np.log(probabilities(z[fit], c[:2], np.cumsum(np.append(c[2:3], np.exp(c[3:]))))[range(len(fit)), place[fit]]).sum()

        c = np.zeros(2 + m - 1)
        if m > 1:
            step = 1e-5 * np.eye(len(c))
            for _ in range(3000):
                c = c - 0.01 * np.array([loss(c + s) - loss(c - s) for s in step]) / 2e-5
        p = np.zeros((90, 5))
        p[:, np.array(labels) - 1] = probabilities(z, c[:2], np.cumsum(np.append(c[2:3], np.exp(c[3:])))) if m > 1 else 1
        of_test.append(p[80:])
        own = [i for i in range(80) if fold[i] == f]
        assert np.allclose([got[i] for i in own], p[own], atol=1e-6)
    assert np.allclose([got[i] for i in range(80, 90)], np.mean(of_test, 0), atol=1e-6)


@pytest.mark.parametrize("absent", [False, True])
def test_implied_mix_equals_expectation_maximization(spark, absent):
    rng = np.random.default_rng(8)
    shares = np.array([0.3, 0.3, 0.0 if absent else 0.1, 0.2, 0.1])
    shares /= shares.sum()
    p = rng.dirichlet([0.2, 2, 0.5, 1, 0.01], 300) * (shares > 0)
    p /= p.sum(1, keepdims=True)
    mix = shares.copy()
    ratio = np.divide(p, shares, out=np.zeros_like(p), where=shares > 0)
    for _ in range(20000):
        mix = (ratio * mix / (ratio @ mix)[:, None]).mean(0)
    rows = spark.createDataFrame([(r.tolist(),) for r in p], "p array<double>")
    assert np.allclose(implied_mix(rows, shares), mix, atol=1e-5)
    assert np.array_equal(implied_mix(rows.limit(0), shares), shares)


def test_error_slices_count_every_row_once_per_kind(spark):
    rows = [(1, 1, "a", 2020, "", "Preface"), (2, 3, "a", None, "x" * 21, "T"), (4, 4, "b", 2020, "x" * 20, "T"), (3, 5, "b", 2021, "", "T")]
    got = {(r["slice_by"], r["slice"]): r for r in error_slices(spark.createDataFrame(
        rows, "label int, assigned int, venue string, year int, abstract string, title string")).collect()}
    totals = defaultdict(int)
    for (kind, _), r in got.items():
        totals[kind] += r["n"]
    assert totals == dict.fromkeys(["all", "label", "venue", "year", "abstract", "front_matter"], 4)
    whole = got["all", "all"]
    assert (whole["accuracy"], whole["bias"], whole["n_middle"], whole["middle_confused"]) == (0.5, 0.75, 3, pytest.approx(1 / 3))
    assert got["front_matter", "true"]["middle_confused"] is None
    assert got["abstract", "long"]["n"] == 1 and got["year", "na"]["bias"] == 1


def test_estimated_mix_run_is_valid_and_reports_the_mixes(spark, data_root, tmp_path):
    result = ordinal.run_estimated_mix_submission(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert result["checks"]["passed"]
    mixes = spark.read.parquet(f"{tmp_path}/target").toPandas()
    assert np.allclose(mixes[["estimated", "train", "tv"]].sum(), 1)
