"""Model operators against independent NumPy statements of the same result."""

import numpy as np
import pytest

from kappaflow.operators.calibration import SEARCH_STARTS, tune_cuts
from kappaflow.operators.linear import feature_stats, gram_sums, ridge_from_gram


def np_qwk(a, b):
    vals = np.union1d(a, b)
    pa = np.searchsorted(vals, a).astype(float)
    pb = np.searchsorted(vals, b).astype(float)
    n = len(a)
    den = n * np.sum(pa ** 2 + pb ** 2) - 2 * pa.sum() * pb.sum()
    return np.nan if den == 0 else 1 - n * np.sum((pa - pb) ** 2) / den


def row_search(y, s):
    """The coordinate cut search evaluated row by row."""
    lo, hi = s.min() - 0.1, s.max() + 0.1
    grid = np.linspace(lo, hi, 600)
    best, best_cuts = -1.0, None
    for start in SEARCH_STARTS:
        cuts = list(np.quantile(s, start))
        local = np_qwk(y, 1 + (s[:, None] > np.sort(cuts)[None, :]).sum(axis=1))
        for _ in range(5):
            improved = False
            for i in range(4):
                for g in grid:
                    cand = sorted(cuts[:i] + [float(g)] + cuts[i + 1:])
                    if not (cand[0] < cand[1] < cand[2] < cand[3]):
                        continue
                    q = np_qwk(y, 1 + (s[:, None] > np.array(cand)[None, :]).sum(axis=1))
                    if q > local:
                        local, cuts, improved = q, cand, True
            if not improved:
                break
        if local > best:
            best, best_cuts = local, sorted(cuts)
    return best_cuts, best


def test_cut_search_equals_row_by_row(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(1, 6, 120)
    # Made-up scores: the label plus noise, rounded so that ties occur.
    s = np.round(y + rng.normal(0, 0.9, 120), 1)
    df = spark.createDataFrame([("m", int(a), float(b)) for a, b in zip(y, s)], "g string, label int, score double")
    got = tune_cuts(df, ["g"], "label", "score").first()
    cuts, q = row_search(y, s)
    assert got["qwk"] == pytest.approx(q, abs=1e-12)
    assert [got["cut1"], got["cut2"], got["cut3"], got["cut4"]] == pytest.approx(cuts, abs=1e-12)


def np_ridge(x, y, alpha, standardize):
    mu = x.mean(axis=0)
    xc = x - mu
    sd = np.ones(x.shape[1])
    if standardize:
        sd = x.std(axis=0)
        sd[sd == 0] = 1.0
        xc = xc / sd
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ (y - y.mean()))
    w = w / sd
    return w, y.mean() - w @ mu


@pytest.mark.parametrize("standardize", [False, True])
def test_gram_ridge_matches_closed_form(spark, standardize):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 6))
    x[:, 5] = 2.0   # a constant column gets scale 1
    y = x @ np.arange(6) + rng.normal(size=300)
    df = spark.createDataFrame([(int(i % 3), x[i].tolist(), float(y[i])) for i in range(300)],
                               "k int, x array<double>, y double").repartition(5)
    grams = gram_sums(df, ["k"], "x", "y")
    g = sum(grams.values())
    w, b = ridge_from_gram(g, 2.5, standardize)
    ew, eb = np_ridge(x, y, 2.5, standardize)
    assert w == pytest.approx(ew, abs=1e-8)
    assert b == pytest.approx(eb, abs=1e-8)


@pytest.mark.parametrize("value", [0.1, 3.7])
def test_constant_columns_get_deviation_one_and_weight_zero(spark, value):
    x = np.random.default_rng(4).normal(size=(500, 2))
    x[:, 1] = value
    df = spark.createDataFrame([(x[i].tolist(), float(x[i, 0])) for i in range(500)], "x array<double>, y double")
    g = gram_sums(df.repartition(7), [], "x", "y")[()]
    assert feature_stats(g)[1][1] == 1.0
    assert ridge_from_gram(g, 1.0, True)[0][1] == 0.0


def test_width_may_differ_between_groups_but_not_within(spark):
    rows = [("a", [1.0, 2.0], 1.0), ("b", [1.0, 2.0, 3.0], 1.0)] * 3
    grams = gram_sums(spark.createDataFrame(rows, "k string, x array<double>, y double"), ["k"], "x", "y")
    assert {k: g.shape for k, g in grams.items()} == {("a",): (4, 4), ("b",): (5, 5)}
    mixed = spark.createDataFrame([*rows, ("a", [1.0], 1.0)], "k string, x array<double>, y double")
    with pytest.raises(Exception, match="different width"):
        gram_sums(mixed, ["k"], "x", "y")


def test_base_scores_are_stored_and_reused(spark, data_root):
    import tempfile
    from kappaflow.plans.stacking import run_base_model_scores
    out = tempfile.mkdtemp(prefix="base-scores-")
    parts = ["te_venue", "te_venue_year", "frontmatter"]
    first = run_base_model_scores(spark, f"{data_root}/sf0.001", out, only=parts)
    rows1 = sorted(tuple(r) for r in first.collect())
    again = run_base_model_scores(spark, f"{data_root}/sf0.001", out, only=parts)
    assert sorted(tuple(r) for r in again.collect()) == rows1
    assert {r[0] for r in rows1} == set(parts)


def test_ridge_stack_matches_numpy(spark, data_root):
    from kappaflow.plans import scores as S
    from kappaflow.plans.features import papers_with_folds
    from kappaflow.plans.stacking import ridge_stack
    data_dir = f"{data_root}/sf0.01"
    grid = S.score_matrix(spark, data_dir).collect()
    papers = {r["id"]: r for r in papers_with_folds(spark, data_dir).collect()}
    models = sorted({r["model"] for r in grid})
    feats = {}
    for r in grid:
        feats.setdefault(r["id"], np.zeros(len(models)))[models.index(r["model"])] = r["score"] or 0.0
    ids = [i for i in feats if i in papers]
    train = [i for i in ids if papers[i]["split"] == "train"]
    x_tr = np.array([feats[i] for i in train])
    y_tr = np.array([papers[i]["label"] for i in train], dtype=float)
    f_tr = np.array([papers[i]["fold"] for i in train])
    expected = {}
    for f in range(5):
        w, b = np_ridge(x_tr[f_tr != f], y_tr[f_tr != f], 1.0, False)
        for i in np.array(train)[f_tr == f]:
            expected[int(i)] = feats[i] @ w + b
    w, b = np_ridge(x_tr, y_tr, 1.0, False)
    for i in ids:
        if papers[i]["split"] != "train":
            expected[int(i)] = feats[i] @ w + b
    got = {r["id"]: r["score"] for r in ridge_stack(spark, data_dir).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[i] - expected[i]) for i in got) < 1e-6


def logistic_gradient(x, y, w, c, balanced):
    """Largest element of the gradient of the penalized objective, relative to the sum of its terms."""
    counts = np.bincount(y - 1, minlength=5)
    weight = len(y) / (5 * counts[y - 1]) if balanced else np.ones(len(y))
    z = x @ w[:, :-1].T + w[:, -1]
    p = np.exp(z - z.max(1, keepdims=True))
    residual = c * (p / p.sum(1, keepdims=True) - np.eye(5)[y - 1]) * weight[:, None]
    return max(np.abs(w[:, :-1] + residual.T @ x).max() / c, np.abs(residual.sum(0)).max() / c) / np.abs(weight[:, None] * x).sum()


@pytest.fixture
def joint_terms(spark):
    """Rows whose terms mostly occur together, in groups of ten."""
    rng = np.random.default_rng(3)
    x = np.repeat(rng.random((2000, 6)) < 0.3, 10, axis=1) * (1 + 0.05 * rng.random((2000, 60)))
    y = np.clip(np.round(1 + 2 * x[:, 0] + x[:, 10] + 20 * (x[:, 1] - x[:, 2]) + rng.normal(size=2000)), 1, 5)
    return spark.createDataFrame([(0, float(k), np.flatnonzero(r).tolist(), r[r > 0].tolist()) for k, r in zip(y, x)],
                                 "model int, y double, indices array<int>, values array<double>")
