"""Jobs over the stored model scores: grids, blends, ranks, quantiles,
per-model QWK, thresholds, calibration, leaderboards and standardization."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kappaflow.operators.calibration import (DEFAULT_CUTS, WINNING_SHARES, cut_label, rank_calibrate,
                                             round_clip, tune_cuts)
from kappaflow.operators.folds import K, stratified_folds as assign_folds
from kappaflow.operators.metrics import qwk
from kappaflow.operators.ranking import approx_quantiles, exact_quantiles, percentile_rank as rank_pct
from kappaflow.operators.pairs import correlations
from kappaflow.plans import common as C
from kappaflow.plans.features import papers_with_folds, target_encode
from kappaflow.plans.sql import CURRENT_PAPERS_CTE, FOLDS_CTE, STORED_SCORES_CTE, with_ctes
from kappaflow.session import stage
from kappaflow.sources.scores import is_finite, sanitize

FOLDS_WITH_ALL = [-1, 0, 1, 2, 3, 4]


# ---------------------------------------------------------------- grid & blend

def score_grid(stored: DataFrame) -> DataFrame:
    """(id, model, split, present, score): every scored id against every stored model."""
    ids = stored.groupBy("id").agg(F.min("split").alias("s_min"), F.max("split").alias("s_max"))
    ids = ids.select("id", F.when(F.col("s_min") == F.col("s_max"), F.col("s_min"))
                     .otherwise(F.lit("conflict")).alias("split"))
    # The stored model list is tiny; each id is expanded against it.
    models = stored.agg(F.array_sort(F.collect_set("model")).alias("models")).withColumn("__k", F.lit(0))
    grid = (ids.withColumn("__k", F.lit(0)).join(F.broadcast(models), "__k")
            .select("id", "split", F.explode("models").alias("model")))
    have = stored.select("model", "id", sanitize(F.col("score")).alias("score"), F.lit(True).alias("present"))
    return (grid.join(have, ["model", "id"], "left")
            .select("id", "model", "split", F.coalesce("present", F.lit(False)).alias("present"), "score"))


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete paper-by-model grid of sanitized current scores with gaps marked."""
    return score_grid(C.stored(spark, data_dir))


SCORE_MATRIX_SQL = with_ctes(STORED_SCORES_CTE) + """
, ids AS (SELECT id, CASE WHEN min(split) = max(split) THEN min(split) ELSE 'conflict' END AS split
          FROM stored GROUP BY id)
, models AS (SELECT DISTINCT model FROM stored)
SELECT ids.id, models.model, ids.split, s.id IS NOT NULL AS present, s.score
FROM ids CROSS JOIN models LEFT JOIN sanitized s ON s.id = ids.id AND s.model = models.model
"""


def blend(stored: DataFrame) -> DataFrame:
    """(id, split, n_models, score): mean of the present sanitized scores per id."""
    ids = stored.groupBy("id").agg(
        F.min("split").alias("s_min"), F.max("split").alias("s_max"),
        F.count(F.lit(1)).cast("int").alias("n_models"),
        F.avg(sanitize(F.col("score"))).alias("score"))
    return ids.select("id", F.when(F.col("s_min") == F.col("s_max"), F.col("s_min"))
                      .otherwise(F.lit("conflict")).alias("split"), "n_models", "score")


def blended(stored: DataFrame) -> DataFrame:
    """(id, score): the blend to 9 places, whatever split the scores carry; the paper's own split counts."""
    return blend(stored).select("id", F.round("score", 9).alias("score"))


def mean_blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the stored models' scores per paper."""
    return blend(C.stored(spark, data_dir))


MEAN_BLEND_SCORES_SQL = with_ctes(STORED_SCORES_CTE) + """
SELECT id, CASE WHEN min(split) = max(split) THEN min(split) ELSE 'conflict' END AS split,
  CAST(count(*) AS INTEGER) AS n_models, avg(score) AS score
FROM sanitized GROUP BY id
"""


# ---------------------------------------------------------------- ranks & quantiles

def finite_scores(stored: DataFrame) -> DataFrame:
    return stored.filter(is_finite(F.col("score")))


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, split, id, pct): average-rank percentile within (model, split)."""
    df = finite_scores(C.stored(spark, data_dir)).select("model", "split", "id", "score")
    return rank_pct(df, ["model", "split"], "score").select("model", "split", "id", "pct")


PERCENTILE_RANK_SQL = with_ctes(STORED_SCORES_CTE) + """
, f AS (SELECT * FROM stored WHERE isfinite(score))
SELECT model, split, id,
  ((SELECT count(*) FROM f g WHERE g.model = f.model AND g.split = f.split AND g.score < f.score)
   + ((SELECT count(*) FROM f g WHERE g.model = f.model AND g.split = f.split AND g.score = f.score) + 1) / 2.0)
  / (SELECT count(*) FROM f g WHERE g.model = f.model AND g.split = f.split) AS pct
FROM f
"""

SCORE_QS = [0.30, 0.35, 0.36, 0.38, 0.50, 0.55, 0.57, 0.60, 0.70, 0.73, 0.74, 0.76, 0.85, 0.88, 0.89, 0.90]


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, split, q, value): exact interpolated quantiles of finite scores."""
    df = finite_scores(C.stored(spark, data_dir)).select("model", "split", "score")
    return exact_quantiles(df, ["model", "split"], "score", SCORE_QS).select("model", "split", "q", "value")


_QS_VALUES = ", ".join(f"({q})" for q in SCORE_QS)
SCORE_QUANTILES_SQL = with_ctes(STORED_SCORES_CTE) + f"""
, f AS (SELECT * FROM stored WHERE isfinite(score))
, o AS (SELECT model, split, score, row_number() OVER (PARTITION BY model, split ORDER BY score) - 1 AS i,
        count(*) OVER (PARTITION BY model, split) AS n FROM f)
, qs AS (SELECT CAST(q AS DOUBLE) AS q FROM (VALUES {_QS_VALUES}) t(q))
, g AS (SELECT DISTINCT model, split, n FROM o)
, w AS (SELECT g.model, g.split, qs.q, qs.q * (g.n - 1) AS h FROM g, qs)
SELECT w.model, w.split, w.q,
  lo.score + (w.h - floor(w.h)) * (hi.score - lo.score) AS value
FROM w JOIN o lo ON lo.model = w.model AND lo.split = w.split AND lo.i = floor(w.h)
JOIN o hi ON hi.model = w.model AND hi.split = w.split AND hi.i = ceil(w.h)
"""

APPROX_QS = [round(i / 100, 2) for i in range(1, 100)]


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, split, q, value): sketch quantiles, rank error about n / 100000."""
    df = finite_scores(C.stored(spark, data_dir)).select("model", "split", "score")
    return approx_quantiles(df, ["model", "split"], "score", APPROX_QS)


# ---------------------------------------------------------------- QWK per model

def train_scored(papers: DataFrame, scores: DataFrame) -> DataFrame:
    """Valid training rows joined with (model, id, score)."""
    train = papers.filter(F.col("split") == "train").select("id", "label", "tv")
    return scores.join(train, "id")


def with_subsets(df: DataFrame) -> DataFrame:
    return (df.withColumn("subset", F.lit("all"))
            .unionByName(df.filter("tv").withColumn("subset", F.lit("tv"))))


def qwk_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """QWK of each stored model's rounded out-of-fold scores, all and tv rows."""
    papers = C.papers_tv(spark, data_dir)
    st = C.stored(spark, data_dir).filter(F.col("split") == "train")
    pred = st.select("model", "id", round_clip(sanitize(F.col("score"))).alias("pred"))
    rows = with_subsets(train_scored(papers, pred))
    return qwk(rows, "label", "pred", by=["model", "subset"]).select("model", "subset", "n", "qwk")


QWK_BY_MODEL_SQL = with_ctes(CURRENT_PAPERS_CTE, STORED_SCORES_CTE) + """
, pr AS (SELECT s.model, s.id, CAST(least(greatest(round_even(s.score, 0), 1), 5) AS INTEGER) AS b, a.label AS a, a.tv
         FROM sanitized s JOIN acc_tv a USING (id) WHERE s.split = 'train' AND a.split = 'train')
, src AS (SELECT model, 'all' AS subset, a, b FROM pr UNION ALL SELECT model, 'tv', a, b FROM pr WHERE tv)
SELECT model, subset, count(*) AS n,
  CASE WHEN count(*) * sum(pa * pa + pb * pb) - 2 * sum(pa) * sum(pb) <> 0 THEN
    1 - count(*) * sum((pa - pb) * (pa - pb)) / (count(*) * sum(pa * pa + pb * pb) - 2.0 * sum(pa) * sum(pb)) END AS qwk
FROM (SELECT s.*, CAST(list_position(v.vals, s.a) - 1 AS DOUBLE) AS pa, CAST(list_position(v.vals, s.b) - 1 AS DOUBLE) AS pb
      FROM src s JOIN (SELECT model, subset, list_sort(list_distinct(list(a) || list(b))) AS vals
                       FROM src GROUP BY model, subset) v USING (model, subset))
GROUP BY model, subset
"""


# ---------------------------------------------------------------- thresholds

def test_scores(stored: DataFrame) -> DataFrame:
    return stored.filter(F.col("split") == "test").select("model", "id", sanitize(F.col("score")).alias("score"))


def apply_thresholds(spark: SparkSession, data_dir: str, cuts=None, inclusive: bool = False) -> DataFrame:
    """(model, id, label) of each stored model's test scores with fixed cuts."""
    cuts = cuts if cuts is not None else DEFAULT_CUTS
    t = test_scores(C.stored(spark, data_dir))
    return t.select("model", "id", cut_label(F.col("score"), cuts, inclusive).alias("label"))


APPLY_THRESHOLDS_SQL = with_ctes(STORED_SCORES_CTE) + """
SELECT model, id, CAST(1 + (score > 1.5)::INT + (score > 2.5)::INT + (score > 3.5)::INT + (score > 4.5)::INT AS INTEGER) AS label
FROM sanitized WHERE split = 'test'
"""


def calibrate_to_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, id, label): each model's test scores labelled by rank to the tv class counts."""
    papers = C.papers_tv(spark, data_dir)
    t = test_scores(C.stored(spark, data_dir))
    return rank_calibrate(t, ["model"], "score", C.tv_target(papers)).select("model", "id", "label")


CALIBRATE_TO_SHARES_SQL = with_ctes(CURRENT_PAPERS_CTE, STORED_SCORES_CTE) + """
, tgt AS (SELECT count(*) FILTER (WHERE label <= 1) AS c1, count(*) FILTER (WHERE label <= 2) AS c2,
          count(*) FILTER (WHERE label <= 3) AS c3, count(*) FILTER (WHERE label <= 4) AS c4, count(*) AS t
          FROM acc_tv WHERE split = 'train' AND tv)
, r AS (SELECT model, id,
        2 * (SELECT count(*) FROM sanitized g WHERE g.split = 'test' AND g.model = s.model AND g.score < s.score)
        + (SELECT count(*) FROM sanitized g WHERE g.split = 'test' AND g.model = s.model AND g.score = s.score) + 1 AS rnum,
        (SELECT count(*) FROM sanitized g WHERE g.split = 'test' AND g.model = s.model) AS n
        FROM sanitized s WHERE split = 'test')
SELECT model, id, CAST(least(5, 1 + (2 * c1 * n <= rnum * t)::INT + (2 * c2 * n <= rnum * t)::INT
                              + (2 * c3 * n <= rnum * t)::INT + (2 * c4 * n <= rnum * t)::INT) AS INTEGER) AS label
FROM r, tgt
"""


def blend_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(w, label, share): the fixed winning-submission shares blended with the tv shares."""
    papers = C.papers_tv(spark, data_dir)
    train_tv = papers.filter((F.col("split") == "train") & F.col("tv"))
    counts = C.label_counts(train_tv)
    total = counts.agg(F.sum("n").alias("t")).withColumn("__k", F.lit(0))
    win = spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(WINNING_SHARES)],
                                "label int, win double")
    ws = spark.createDataFrame([(w,) for w in (0.3, 0.5, 0.7)], "w double").withColumn("__k", F.lit(0))
    raw = (counts.withColumn("__k", F.lit(0)).join(total, "__k").join(win, "label")
           .join(F.broadcast(ws), "__k")
           .withColumn("raw", F.col("w") * F.col("win") + (1 - F.col("w")) * (F.col("n") / F.col("t"))))
    return raw.select("w", "label", (F.col("raw") / F.sum("raw").over(Window.partitionBy("w"))).alias("share"))


BLEND_DISTRIBUTIONS_SQL = with_ctes(CURRENT_PAPERS_CTE) + """
, c AS (SELECT CAST(l AS INTEGER) AS label, (SELECT count(*) FROM acc_tv WHERE split = 'train' AND tv AND label = l)
        / (SELECT count(*) FROM acc_tv WHERE split = 'train' AND tv) AS tv FROM range(1, 6) r(l))
, win AS (SELECT * FROM (VALUES (1, 0.409), (2, 0.174), (3, 0.159), (4, 0.094), (5, 0.163)) t(label, s))
, raw AS (SELECT CAST(w AS DOUBLE) AS w, c.label, w * CAST(win.s AS DOUBLE) + (1 - w) * c.tv AS raw
          FROM c JOIN win USING (label), (VALUES (0.3), (0.5), (0.7)) ws(w))
SELECT w, label, raw / sum(raw) OVER (PARTITION BY w) AS share FROM raw
"""


def quantile_thresholds(spark: SparkSession, data_dir: str, shares=None) -> DataFrame:
    """(model, id, label): cuts at test-score quantiles of cumulative normalized shares."""
    shares = np.asarray(shares if shares is not None else WINNING_SHARES, dtype=float)
    qs = list(np.cumsum(shares / shares.sum())[:4])
    t = test_scores(C.stored(spark, data_dir))
    quant = exact_quantiles(t, ["model"], "score", qs)
    cuts = quant.groupBy("model").agg(F.array_sort(F.collect_list("value")).alias("cuts"))
    return (t.join(cuts, "model")
            .select("model", "id", cut_label(F.col("score"), F.col("cuts"), inclusive=True).alias("label")))


def tune_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, subset, label, score) of all stored models plus the 'mean' blend."""
    papers = C.papers_tv(spark, data_dir)
    st = C.stored(spark, data_dir)
    per_model = st.filter(F.col("split") == "train").select("model", "id", sanitize(F.col("score")).alias("score"))
    mean = blended(st).select(F.lit("mean").alias("model"), "id", "score")
    return with_subsets(train_scored(papers, per_model.unionByName(mean)))


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, subset, cut1..cut4, qwk) of the coordinate cut search."""
    rows = tune_rows(spark, data_dir).select("model", "subset", "label", "score")
    return tune_cuts(rows, ["model", "subset"], "label", "score")


def heldout_cut_qwk(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, subset, n, mean_qwk, sd_qwk, min_qwk, max_qwk): QWK of labels cut by the other folds.

    For every fold seed, each fold is labelled with the cuts tuned on the other four,
    so no label influences its own cuts; the spread is taken over the seeds.
    """
    train = C.papers_tv(spark, data_dir).filter(F.col("split") == "train")
    folds = assign_folds(train.select("id", "label")).select("seed", "id", "fold")
    return heldout_qwk(stage(tune_rows(spark, data_dir).join(folds, "id")))


def heldout_qwk(rows: DataFrame) -> DataFrame:
    """The spread of held-out QWK from (model, subset, seed, fold, label, score)."""
    keys = ["model", "subset", "seed"]
    others = F.array_remove(F.array(*[F.lit(f) for f in range(K)]), F.col("fold"))
    fitting = rows.select(*keys, F.explode(others).alias("fold"), "label", "score")
    # Models x subsets x seeds x folds: a table of cuts, whatever the number of papers.
    # It is stored, so that its measured size decides whether it is broadcast to the papers.
    cuts = stage(tune_cuts(fitting, [*keys, "fold"], "label", "score").select(
        *keys, "fold", F.array("cut1", "cut2", "cut3", "cut4").alias("cuts")))
    labelled = (rows.join(cuts, [*keys, "fold"], "left")
                .withColumn("pred", F.when(F.col("cuts").isNotNull(), cut_label(F.col("score"), F.col("cuts")))))
    per_seed = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                .join(qwk(labelled, "label", "pred", by=keys).withColumnRenamed("n", "n_cut"), keys, "left")
                .withColumn("qwk", F.when(F.col("n_cut") == F.col("n"), F.col("qwk"))))
    return per_seed.groupBy("model", "subset").agg(
        F.max("n").alias("n"), F.avg("qwk").alias("mean_qwk"), F.stddev_pop("qwk").alias("sd_qwk"),
        F.min("qwk").alias("min_qwk"), F.max("qwk").alias("max_qwk"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored models, the venue-mean baseline and the majority class, ranked by tuned tv QWK."""
    rows = tune_rows(spark, data_dir).filter(F.col("model") != "mean").select("model", "subset", "label", "score")
    papers = C.papers_tv(spark, data_dir)
    te = target_encode(spark, data_dir).filter(F.col("split") == "train").select(
        F.lit("venue_mean").alias("model"), "id", F.col("te_venue").alias("score"))
    venue_rows = with_subsets(train_scored(papers, te)).select("model", "subset", "label", "score")
    tuned = tune_cuts(rows.unionByName(venue_rows), ["model", "subset"], "label", "score")
    train = papers.filter(F.col("split") == "train")
    majority = (C.label_counts(train).orderBy(F.desc("n"), "label").limit(1)
                .select(F.col("label").alias("pred")).withColumn("__k", F.lit(0)))
    maj_rows = with_subsets(train.select("id", "label", "tv").withColumn("__k", F.lit(0))
                            .join(F.broadcast(majority), "__k"))
    maj = qwk(maj_rows, "label", "pred", by=["subset"]).select(F.lit("majority").alias("model"), "subset", "qwk")
    allq = tuned.select("model", "subset", "qwk").unionByName(maj)
    wide = allq.groupBy("model").agg(F.max(F.when(F.col("subset") == "all", F.col("qwk"))).alias("qwk_all"),
                                     F.max(F.when(F.col("subset") == "tv", F.col("qwk"))).alias("qwk_tv"))
    base = wide.filter(F.col("model") == "venue_mean").select(F.col("qwk_tv").alias("base_tv")) \
        .withColumn("__k", F.lit(0))
    out = wide.withColumn("__k", F.lit(0)).join(F.broadcast(base), "__k", "left")
    # One row per candidate: a small table, ranked globally.
    rank = F.row_number().over(Window.orderBy(F.col("qwk_tv").desc_nulls_last(), F.col("model")))
    return out.select(F.col("model").alias("candidate"), "qwk_all", "qwk_tv",
                      (F.col("qwk_tv") - F.col("base_tv")).alias("gain_tv"), rank.cast("int").alias("rank"))


def venue_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, venue, used_global, label): per-venue tuned cuts with a global fallback."""
    papers = C.papers_tv(spark, data_dir)
    st = C.stored(spark, data_dir)
    oof = (papers.filter(F.col("split") == "train").select("id", "venue", "label")
           .join(blended(st), "id"))
    global_cuts = tune_cuts(oof.withColumn("g", F.lit("all")).select("g", "label", "score"),
                            ["g"], "label", "score").drop("g", "qwk")
    venue_cuts = tune_cuts(oof.select("venue", "label", "score"), ["venue"], "label", "score").drop("qwk")
    test = (papers.filter(F.col("split") != "train").select("id", "venue")
            .join(blended(st), "id"))
    cuts = ["cut1", "cut2", "cut3", "cut4"]
    j = (test.join(venue_cuts, "venue", "left")
         .withColumn("used_global", F.col("cut1").isNull())
         .withColumn("__k", F.lit(0))
         .join(F.broadcast(global_cuts.select(*[F.col(c).alias("g_" + c) for c in cuts])
                           .withColumn("__k", F.lit(0))), "__k"))
    arr = F.when(F.col("used_global"), F.array(*[F.col("g_" + c) for c in cuts])) \
        .otherwise(F.array(*[F.col(c) for c in cuts]))
    return j.select("id", "venue", "used_global", cut_label(F.col("score"), arr).alias("label"))


# ---------------------------------------------------------------- standardize & correlate

def fold_standardized(grid: DataFrame, papers_folds: DataFrame, folds=None) -> DataFrame:
    """(fold, model, id, z): z-scores with mean and population deviation of the fitting set
    (training rows outside the fold; all training rows for fold -1); deviation 0 -> 1."""
    folds = folds if folds is not None else FOLDS_WITH_ALL
    present = grid.filter("present").select("model", "id", "score")
    train = papers_folds.filter(F.col("split") == "train").select("id", "fold")
    per = (present.join(train, "id").groupBy("model", "fold")
           .agg(F.sum("score").alias("s1"), F.sum(F.col("score") * F.col("score")).alias("s2"),
                F.count(F.lit(1)).alias("c")))
    tot = per.groupBy("model").agg(F.sum("s1").alias("t1"), F.sum("s2").alias("t2"), F.sum("c").alias("tc"))
    stats = (tot.withColumn("f", F.explode(F.array(*[F.lit(int(f)) for f in folds])))
             .join(per.withColumnRenamed("fold", "f"), ["model", "f"], "left")
             .select("model", "f",
                     (F.col("t1") - F.coalesce("s1", F.lit(0.0))).alias("a1"),
                     (F.col("t2") - F.coalesce("s2", F.lit(0.0))).alias("a2"),
                     (F.col("tc") - F.coalesce("c", F.lit(0))).alias("ac")))
    mean = F.col("a1") / F.col("ac")
    var = F.greatest(F.col("a2") / F.col("ac") - mean * mean, F.lit(0.0))
    stats = stats.select("model", "f", mean.alias("mu"),
                         # A constant score leaves a rounding error of this size instead of 0.
                         F.when(var <= 1e-12 * F.col("a2") / F.col("ac"), F.lit(1.0)).otherwise(F.sqrt(var)).alias("sd"))
    return (present.join(stats, "model")
            .select(F.col("f").cast("int").alias("fold"), "model", "id",
                    ((F.col("score") - F.col("mu")) / F.col("sd")).alias("z")))


def standardize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold (and -1 for all), model and scored id: the training-fold z-score."""
    grid = score_grid(C.stored(spark, data_dir))
    return fold_standardized(grid, papers_with_folds(spark, data_dir))


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of stored models' finite out-of-fold scores."""
    every = C.stored(spark, data_dir)
    names = sorted(r["model"] for r in every.select("model").distinct().collect())
    scores = every.where((F.col("split") == "train") & is_finite(F.col("score"))).select(F.col("model").alias("name"), "id", "score")
    return spark.createDataFrame(correlations(scores, names), "model_a string, model_b string, n bigint, r double")


SCORE_CORRELATION_SQL = with_ctes(STORED_SCORES_CTE) + """
, f AS (SELECT * FROM stored WHERE split = 'train' AND isfinite(score))
, models AS (SELECT DISTINCT model FROM stored)
, p AS (SELECT a.model AS model_a, b.model AS model_b, a.score AS x, b.score AS y
        FROM f a JOIN f b ON a.id = b.id AND a.model < b.model)
, agg AS (SELECT model_a, model_b, count(*) AS n, corr(y, x) AS r, var_pop(x) AS vx, var_pop(y) AS vy
          FROM p GROUP BY model_a, model_b)
SELECT m1.model AS model_a, m2.model AS model_b, coalesce(n, 0) AS n,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r END AS r
FROM models m1 JOIN models m2 ON m1.model < m2.model LEFT JOIN agg ON agg.model_a = m1.model AND agg.model_b = m2.model
"""



STANDARDIZE_SCORES_SQL = with_ctes(CURRENT_PAPERS_CTE, STORED_SCORES_CTE, FOLDS_CTE) + """
, fit AS (
  SELECT fs.f AS fold, s.model, avg(s.score) AS mu, stddev_pop(s.score) AS sd
  FROM sanitized s JOIN folds USING (id), (VALUES (-1), (0), (1), (2), (3), (4)) fs(f)
  WHERE folds.fold <> fs.f GROUP BY fs.f, s.model
)
SELECT CAST(fit.fold AS INTEGER) AS fold, s.model, s.id,
  (s.score - fit.mu) / CASE WHEN fit.sd = 0 THEN 1 ELSE fit.sd END AS z
FROM sanitized s JOIN fit USING (model)
"""


def _quantile_thresholds_sql() -> str:
    shares = np.asarray(WINNING_SHARES, dtype=float)
    qs = np.cumsum(shares / shares.sum())[:4]
    cut_cols = ", ".join(f"quantile_cont(score, {repr(float(q))}) AS c{k + 1}" for k, q in enumerate(qs))
    return with_ctes(STORED_SCORES_CTE) + f"""
, t AS (SELECT model, id, score FROM sanitized WHERE split = 'test')
, cuts AS (SELECT model, {cut_cols} FROM t GROUP BY model)
SELECT model, id, CAST(1 + (c1 <= score)::INT + (c2 <= score)::INT + (c3 <= score)::INT + (c4 <= score)::INT AS INTEGER)
  AS label
FROM t JOIN cuts USING (model)
"""


QUANTILE_THRESHOLDS_SQL = _quantile_thresholds_sql()
