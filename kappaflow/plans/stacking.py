"""Stacking jobs: ridge stacks over base scores, seed stability, boosted trees,
the first- and second-stage model sets and the rebuilt submission."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.functions.text import frontmatter_strict
from kappaflow.operators.calibration import tune_cuts
from kappaflow.operators.folds import DEFAULT_SEEDS, stratified_folds
from kappaflow.operators.validation import compare_keyed
from kappaflow.operators.linear import (coefficient_table, dot_score, fold_complements, gram_sums,
                                        ridge_from_gram)
from kappaflow.operators.trees import Boosting, boosted_scores
from kappaflow.plans import common as C
from kappaflow.plans.features import FOLD_IDS, fold_mean_encode, metadata_frame, papers_with_folds, target_encode
from kappaflow.plans.scores import with_subsets
from kappaflow.plans.submissions import calibrated_template
from kappaflow.plans.text_models import (TFIDF_RIDGE_PRESETS, block_weights, tfidf_logistic, tfidf_logistic_scores,
                                         tfidf_ridge_scores, title_components)
from kappaflow.plans.vectors import (embedding_components, embedding_logistic, embedding_ridge, knn_label_mean,
                                     knn_weighted, unscaled_embedding_ridge, vector_rows)
from kappaflow.session import stage
from kappaflow.sources.runs import load_template
from kappaflow.sources.writers import materialize, write_csv, write_parquet
from kappaflow.sources.scores import sanitize

STACK_ALPHAS = [0.3, 0.5, 1.0, 2.0, 5.0, 10.0]


# ---------------------------------------------------------------- feature assembly

def wide_features(scores: DataFrame, papers: DataFrame) -> tuple[DataFrame, list[str]]:
    """(id, split, label, tv, x): one array of base scores per accepted paper.

    ``scores``: long (model, id, score). Models are ordered by name; a missing
    or non-finite score counts as 0. Papers without any score are dropped.
    """
    models = sorted(r["model"] for r in scores.select("model").distinct().collect())
    clean = scores.select("model", "id", F.coalesce(sanitize(F.col("score")), F.lit(0.0)).alias("score"))
    marr = F.array(*[F.lit(m) for m in models])
    per_id = (clean.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("model", "score"))).alias("m"))
              .select("id", F.transform(marr, lambda name: F.coalesce(F.col("m")[name], F.lit(0.0))).alias("x")))
    rows = papers.select("id", "split", "label", "tv").join(per_id, "id")
    return stage(rows), models


# ---------------------------------------------------------------- ridge stacks

def ridge_stack_scores(rows: DataFrame, folds: DataFrame, dim: int, alpha: float = 1.0) -> DataFrame:
    """(id, split, score): unscaled ridge; out-of-fold for training rows, full refit for test."""
    spark = rows.sparkSession
    r = rows.join(folds.select("id", "fold"), "id", "left")
    train = r.filter(F.col("split") == "train").withColumn("g", F.lit("s"))
    grams = gram_sums(train, ["g", "fold"], "x", "label")
    fits, totals = fold_complements(grams, 1, FOLD_IDS)
    coef_rows = [(int(k[1]),) + tuple(_wb(g, alpha, False)) for k, g in fits.items()]
    coef_rows.append((-1,) + tuple(_wb(totals[("s",)], alpha, False)))
    coefs = coefficient_table(spark, coef_rows, "mfold int")
    scored = (r.withColumn("mfold", F.when(F.col("split") == "train", F.col("fold")).otherwise(F.lit(-1)))
              .join(F.broadcast(coefs), "mfold")
              .select("id", "split", dot_score("x", F.col("w"), F.col("b")).alias("score")))
    return scored


def _wb(g, alpha, standardize):
    w, b = ridge_from_gram(g, alpha, standardize)
    return w.tolist(), float(b)


def ridge_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled ridge (alpha 1) stack of the stored models' scores."""
    papers = papers_with_folds(spark, data_dir)
    stored = C.stored(spark, data_dir)
    rows, models = wide_features(stored.select("model", "id", "score"), papers)
    return ridge_stack_scores(rows, papers, len(models), 1.0)


def seed_scores(rows: DataFrame, alphas=None, seeds=None) -> DataFrame:
    """(id, split, scores): standardized ridge scores of a paper, seeds within alphas.

    Training rows get the out-of-fold score of each seed's fold; test rows
    the mean of the five fold models of the seed, which is the score of the model
    with the mean coefficients. All 150 fits come from one pass of Gram sums
    per (seed, fold), and every paper is scored in its own row.
    """
    alphas = alphas if alphas is not None else STACK_ALPHAS
    seeds = seeds if seeds is not None else DEFAULT_SEEDS
    train = rows.filter(F.col("split") == "train")
    folds = stage(stratified_folds(train.select("id", "label"), seeds).select("seed", "id", "fold"))
    fits, _ = fold_complements(gram_sums(train.join(folds, "id"), ["seed", "fold"], "x", "label"), 1, FOLD_IDS)
    models = []  # per alpha and seed: one model per fold, then their mean
    for a in alphas:
        for s in seeds:
            of_seed = [ridge_from_gram(fits[s, f], a, True) for f in FOLD_IDS if (s, f) in fits]
            if of_seed:
                of_seed.append(tuple(np.mean(part, axis=0) for part in zip(*of_seed)))
            models.append([(w.tolist(), float(b)) for w, b in of_seed])
    # One row with alphas x seeds x 6 models, broadcast.
    table = rows.sparkSession.createDataFrame([(0, models)], "__k int, models array<array<struct<w: array<double>, b: double>>>")
    held = folds.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("seed", "fold"))).alias("held"))
    seed_of = F.array(*[F.lit(int(s)) for s in seeds])
    mean_model = F.lit(len(FOLD_IDS))

    def score(of_seed, i):
        model = F.get(of_seed, F.coalesce(F.col("held")[F.get(seed_of, i % len(seeds))], mean_model))
        return dot_score("x", model["w"], model["b"])

    return (rows.select("id", "split", "x", F.lit(0).alias("__k")).join(held, "id", "left").join(F.broadcast(table), "__k")
            .select("id", "split", F.transform("models", score).alias("scores")))


def by_alpha_and_seed(scores: DataFrame, alphas=None, seeds=None) -> DataFrame:
    """(alpha, seed, id, split, score): one row per score of ``seed_scores``."""
    names = [(float(a), int(s)) for a in alphas or STACK_ALPHAS for s in seeds or DEFAULT_SEEDS]
    return (scores.select("id", "split", F.explode(F.array(*[
        F.struct(F.lit(a).alias("alpha"), F.lit(s).alias("seed"), F.col("scores")[i].alias("score"))
        for i, (a, s) in enumerate(names)])).alias("r")).select("r.alpha", "r.seed", "id", "split", "r.score"))


def seed_means(scores: DataFrame, alphas=None, seeds=None) -> DataFrame:
    """(alpha, id, split, score): the scores of ``seed_scores`` averaged over seeds."""
    n = len(seeds or DEFAULT_SEEDS)
    mean = lambda i: F.aggregate(F.slice("scores", i * n + 1, n), F.lit(0.0), lambda a, x: a + x) / n
    return (scores.select("id", "split", F.explode(F.array(*[
        F.struct(F.lit(float(a)).alias("alpha"), mean(i).alias("score"))
        for i, a in enumerate(alphas or STACK_ALPHAS)])).alias("r")).select("r.alpha", "id", "split", "r.score"))


def multiseed_from_rows(rows: DataFrame, alphas=None, seeds=None):
    """(result, per-alpha tuned tv QWK, per-seed scores)."""
    scores = stage(seed_scores(rows, alphas, seeds))
    averaged = seed_means(scores, alphas, seeds)
    labels = rows.select("id", "label", "tv")
    tv_train = (averaged.filter(F.col("split") == "train").join(labels, "id").filter("tv")
                .select("alpha", "label", "score"))
    tuned = tune_cuts(tv_train, ["alpha"], "label", "score")
    best = tuned.orderBy(F.col("qwk").desc_nulls_last(), F.col("alpha")).first()
    chosen = float(best["alpha"])
    result = (averaged.filter(F.col("alpha") == chosen)
              .select("id", "split", F.col("alpha"), "score"))
    return result, tuned, by_alpha_and_seed(scores, alphas, seeds)


def multiseed_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, split, alpha, score): seed-averaged standardized ridge stack, alpha chosen on tv rows."""
    papers = C.papers_tv(spark, data_dir)
    rows, models = wide_features(C.stored(spark, data_dir).select("model", "id", "score"), papers)
    result, _, _ = multiseed_from_rows(rows)
    return result


def seed_qwk(per_seed: DataFrame, rows: DataFrame) -> DataFrame:
    """(alpha, seed, subset, cut1..cut4, qwk): tuned QWK of each seed's out-of-fold score."""
    tr = per_seed.filter(F.col("split") == "train").join(rows.select("id", "label", "tv"), "id")
    both = (tr.withColumn("subset", F.lit("all"))
            .unionByName(tr.filter("tv").withColumn("subset", F.lit("tv"))))
    return tune_cuts(both.select("alpha", "seed", "subset", "label", "score"),
                     ["alpha", "seed", "subset"], "label", "score")


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """(alpha, subset, mean_qwk, sd_qwk, min_qwk, max_qwk) of per-seed tuned QWK."""
    papers = C.papers_tv(spark, data_dir)
    rows, models = wide_features(C.stored(spark, data_dir).select("model", "id", "score"), papers)
    per_seed = by_alpha_and_seed(stage(seed_scores(rows)))
    tuned = seed_qwk(per_seed, rows)
    return tuned.groupBy("alpha", "subset").agg(
        F.avg("qwk").alias("mean_qwk"), F.stddev_pop("qwk").alias("sd_qwk"),
        F.min("qwk").alias("min_qwk"), F.max("qwk").alias("max_qwk"))


def ablate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """(left_out, n_models, qwk_all, qwk_tv): tuned out-of-fold QWK of the stack without each stored model."""
    papers = papers_with_folds(spark, data_dir)
    rows, models = wide_features(C.stored(spark, data_dir).select("model", "id", "score"), papers)
    train = rows.filter(F.col("split") == "train").join(papers.select("id", "fold"), "id")
    return ablation(stage(train), models)


def ablation(train: DataFrame, models: list[str], alpha: float = 1.0) -> DataFrame:
    """Restack (id, label, tv, fold, x) without each of ``models``, which name the elements of x.

    Leaving a model out removes its row and column from the sums, so one pass over
    the papers serves all stacks, and all stacks are compared on the same rows.
    """
    spark = train.sparkSession
    fits, _ = fold_complements(gram_sums(train.withColumn("g", F.lit("s")), ["g", "fold"], "x", "label"), 1, FOLD_IDS)
    left_out = {"(none)": list(range(len(models)))} | {
        m: [j for j in range(len(models)) if j != i] for i, m in enumerate(models)}
    coef_rows = []
    for name, kept in left_out.items():
        if not kept:
            continue
        at = [0, *[j + 1 for j in kept], len(models) + 1]
        for (_, fold), g in fits.items():
            w = np.zeros(len(models))
            w[kept], b = ridge_from_gram(g[np.ix_(at, at)], alpha, False)
            coef_rows.append((name, int(fold), w.tolist(), float(b)))
    coefs = coefficient_table(spark, coef_rows, "left_out string, fold int")
    # One coefficient row per (left_out, fold), broadcast.
    scored = (train.join(F.broadcast(coefs), "fold")
              .select("left_out", "label", "tv", F.round(dot_score("x", F.col("w"), F.col("b")), 9).alias("score")))
    tuned = tune_cuts(with_subsets(scored), ["left_out", "subset"], "label", "score")
    pick = lambda subset: F.max(F.when(F.col("subset") == subset, F.col("qwk")))
    names = spark.createDataFrame([(name, len(kept)) for name, kept in left_out.items()], "left_out string, n_models int")
    return names.join(tuned.groupBy("left_out").agg(pick("all").alias("qwk_all"), pick("tv").alias("qwk_tv")),
                      "left_out", "left")


# ---------------------------------------------------------------- boosted trees

TREES = Boosting()


def _padded(values: str, n: int):
    """An array of ``n`` numbers, with zeros for those that are missing."""
    zeros = F.array_repeat(F.lit(0.0), n)
    return F.slice(F.concat(F.coalesce(values, F.array().cast("array<double>")), zeros), 1, n)


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    papers = papers_with_folds(spark, data_dir)
    meta = metadata_frame(papers.drop("tv", "is_test"))
    meta_cols = ["n_auth", "title_len", "title_wc", "has_doi10", "yearn", "venue_id"] + \
        [c for c in meta.columns if c.startswith("kw_")]
    meta_arr = meta.select("id", F.array(*[F.col(c).cast("double") for c in meta_cols]).alias("meta"))
    tsvd = title_components(papers, 64).withColumnRenamed("values", "tsvd")
    esvd = embedding_components(spark, data_dir, 32).withColumnRenamed("values", "esvd")
    means = (fold_mean_encode(spark, data_dir).where("fold >= 0")
             .groupBy("id").agg(F.collect_list(F.struct("fold", "value")).alias("means")))
    # Features are stored once for each paper; only the venue mean differs between the folds.
    stored = stage(papers.select("id", "split", "label", F.col("fold").alias("own_fold"))
                   .join(meta_arr, "id").join(tsvd, "id", "left").join(esvd, "id", "left").join(means, "id")
                   .select("id", "split", "label", "own_fold", "means",
                           F.concat("meta", _padded("tsvd", 64), _padded("esvd", 32)).alias("features")))
    feats = (stored.withColumn("mean", F.explode("means")).select(
        F.col("mean.fold").alias("model"), "id", "split", F.col("label").cast("double").alias("y"),
        ((F.col("split") == "train") & (F.col("own_fold") != F.col("mean.fold"))).alias("fits"),
        F.concat("features", F.array("mean.value")).alias("features")))

    return (boosted_scores(feats, len(FOLD_IDS), TREES).groupBy("id", "split").agg(F.avg("score").alias("score"))
            .select(F.lit("boosted_trees_meta").alias("model"), "id", "split", "score"))


def boosted_trees_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, split, score): gradient-boosted trees on metadata, SVD components and fold venue mean."""
    return boosted_trees_scores(spark, data_dir).select("id", "split", "score")


# ---------------------------------------------------------------- model sets

BASE_PAIRS = [("enc_sci", "title"), ("enc_gen", "title"), ("enc_sci", "titabs")]


def base_model_parts(spark: SparkSession, data_dir: str) -> dict:
    """Named producers of the first-stage base scores, each (model, id, split, score)."""

    def te(col):
        return lambda: target_encode(spark, data_dir).select(
            F.lit(col).alias("model"), "id", "split", F.col(col).alias("score"))

    def knn():
        k = knn_label_mean(spark, data_dir)
        return (k.select(F.lit("knn10").alias("model"), "id", "split", F.col("knn10").alias("score"))
                .unionByName(k.select(F.lit("knn25").alias("model"), "id", "split",
                                      F.col("knn25").alias("score"))))

    def frontmatter():
        return papers_with_folds(spark, data_dir).select(
            F.lit("frontmatter").alias("model"), "id", "split",
            frontmatter_strict(F.col("title")).cast("double").alias("score"))

    return {
        "embedding_ridge": lambda: embedding_ridge(spark, data_dir, BASE_PAIRS),
        "embedding_logistic": lambda: embedding_logistic(spark, data_dir, BASE_PAIRS),
        "title_tfidf_lrev": lambda: tfidf_logistic(spark, data_dir),
        "te_venue": te("te_venue"),
        "te_venue_year": te("te_venue_year"),
        "frontmatter": frontmatter,
        "knn": knn,
    }


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def base_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, id, split, score) of the first-stage base models."""
    return _union([make() for make in base_model_parts(spark, data_dir).values()])


def base_score_coverage(table: DataFrame, template: DataFrame) -> DataFrame:
    """(model, n_template, n_scored, n_missing): template ids scored by each base model."""
    n_tmpl = template.agg(F.count(F.lit(1)).alias("n_template")).withColumn("__k", F.lit(0))
    have = (table.select("model", "id").join(template.select("id"), "id", "left_semi")
            .groupBy("model").agg(F.count(F.lit(1)).alias("n_scored")))
    models = table.select("model").distinct()
    return (models.join(have, "model", "left").withColumn("__k", F.lit(0)).join(F.broadcast(n_tmpl), "__k")
            .select("model", "n_template", F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
                    (F.col("n_template") - F.coalesce("n_scored", F.lit(0))).alias("n_missing")))


def run_base_model_scores(spark: SparkSession, data_dir: str, out_dir: str, only=None) -> DataFrame:
    """Store each base-score part under ``out_dir/<part>`` (partitioned by model),
    reusing parts whose stored output is complete, and write the template
    coverage of every model to ``out_dir/_coverage`` (stacking counts a missing
    score as 0). Returns the stored base-score table."""
    parts = base_model_parts(spark, data_dir)
    names = [n for n in parts if only is None or n in only]
    stored = [materialize(spark, parts[n](), f"{out_dir}/{n}", reuse=True, partition_by=["model"])
              .select("model", "id", "split", "score") for n in names]
    table = _union(stored)
    write_parquet(base_score_coverage(table, load_template(spark, data_dir)), f"{out_dir}/_coverage")
    return table


STAGE2_PAIRS = [("enc_sci", "titabs"), ("enc_gen", "titabs")]


def stage2_base_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, id, split, score) of the ten second-stage base models."""
    papers = papers_with_folds(spark, data_dir)
    presets = {"word_ridge": [("word", 1, 2, 2, 50000)], "char_ridge": [("char", 3, 5, 3, 80000)]}
    parts = [tfidf_ridge_scores(papers, presets)]
    bw = [block_weights(papers, "word", 1, 2, 2, 50000), block_weights(papers, "char", 3, 5, 3, 80000)]
    parts.append(tfidf_logistic_scores(papers, bw, "wc_logreg", 3.0, False))
    heads = unscaled_embedding_ridge(vector_rows(spark, data_dir, pairs=STAGE2_PAIRS), 1.0)
    parts.append(heads.withColumn("model", F.concat(F.lit("s2_"), "model")))
    for enc, var in STAGE2_PAIRS:
        parts.append(knn_weighted(spark, data_dir, enc, var)
                     .select(F.lit(f"{enc}_{var}_knn").alias("model"), "id", "split", "score"))
    parts.append(boosted_trees_scores(spark, data_dir))
    stored = C.stored(spark, data_dir).filter(F.col("model").isin("ft_sci_b", "ft_cite_b"))
    parts.append(stored.select("model", "id", "score").join(papers.select("id", "split"), "id")
                 .select("model", "id", "split", "score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage2_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, split, score): ridge stack (alpha 1) of the ten second-stage base scores."""
    papers = papers_with_folds(spark, data_dir)
    base = stage(stage2_base_scores(spark, data_dir))
    rows, models = wide_features(base.select("model", "id", "score"), papers)
    return ridge_stack_scores(rows, papers, len(models), 1.0)


def _rebuild_scores(spark: SparkSession, data_dir: str, base: DataFrame, tfidf: DataFrame):
    papers = papers_with_folds(spark, data_dir)
    stored = C.stored(spark, data_dir).select("model", "id", "score")
    scores = stage(base.select("model", "id", "score").unionByName(tfidf.select("model", "id", "score"))
                   .unionByName(stored))
    rows, models = wide_features(scores, papers)
    result, tuned, per_seed = multiseed_from_rows(rows)
    test = result.filter(F.col("split") != "train").select("id", F.round("score", 9).alias("score"))
    tmpl = C.scored_template(load_template(spark, data_dir), test)
    labels = calibrated_template(tmpl, papers, C.tv_target(papers))
    return papers, rows, result, tuned, per_seed, labels


def rebuild_stack_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, id, label): full stack rebuilt from all inputs, calibrated and overridden."""
    papers = papers_with_folds(spark, data_dir)
    base = base_model_scores(spark, data_dir)
    tfidf = tfidf_ridge_scores(papers, TFIDF_RIDGE_PRESETS)
    return _rebuild_scores(spark, data_dir, base, tfidf)[5].orderBy("line_no")


def run_rebuild_stack_submission(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """The full rebuild as a restartable job writing every intermediate result.

    Stores the base scores per part and the TF-IDF ridge scores (both reused
    on a rerun when complete), the tuned QWK per alpha and seed, the chosen
    alpha with its cuts, the stacked scores, and the submission CSV in
    template order with its checks against the template.
    """
    from kappaflow.plans.submissions import submission_checks

    papers = papers_with_folds(spark, data_dir)
    base = run_base_model_scores(spark, data_dir, f"{out_dir}/base_scores")
    tfidf = materialize(spark, tfidf_ridge_scores(papers, TFIDF_RIDGE_PRESETS), f"{out_dir}/tfidf_ridge",
                        reuse=True, partition_by=["model"])
    _, rows, result, tuned, per_seed, labels = _rebuild_scores(spark, data_dir, base, tfidf)
    write_parquet(seed_qwk(per_seed, rows), f"{out_dir}/seed_qwk")
    chosen = result.select("alpha").first()["alpha"]
    write_parquet(tuned.filter(F.col("alpha") == chosen), f"{out_dir}/stack_params")
    write_parquet(result, f"{out_dir}/stack_scores")
    # The stored scores must equal the ones just computed (ids, split, alpha, score).
    artifact = compare_keyed(spark.read.parquet(f"{out_dir}/stack_scores"), result, ["id"],
                             ["split", "alpha", "score"])
    write_parquet(artifact, f"{out_dir}/artifact_check")
    labels = labels.persist()
    write_csv(labels.orderBy("line_no").select("id", F.col("label").alias("Label")), f"{out_dir}/submission_csv")
    checks = submission_checks(labels, load_template(spark, data_dir))
    write_parquet(checks, f"{out_dir}/checks")
    out = {"alpha": chosen, "checks": checks.first().asDict(),
           "artifact": spark.read.parquet(f"{out_dir}/artifact_check").first().asDict()}
    labels.unpersist()
    return out


def run_multiseed_stack(spark: SparkSession, data_dir: str, out_dir: str) -> float:
    """Stack the stored scores and write tuned QWK per alpha and seed, the chosen
    alpha with its cuts, and the stacked scores. Returns the chosen alpha."""
    papers = C.papers_tv(spark, data_dir)
    rows, models = wide_features(C.stored(spark, data_dir).select("model", "id", "score"), papers)
    result, tuned, per_seed = multiseed_from_rows(rows)
    write_parquet(seed_qwk(per_seed, rows), f"{out_dir}/seed_qwk")
    chosen = result.select("alpha").first()["alpha"]
    write_parquet(tuned.filter(F.col("alpha") == chosen), f"{out_dir}/stack_params")
    write_parquet(result, f"{out_dir}/stack_scores")
    return chosen


def run_stage2_stack(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the ten second-stage base scores (reused when complete), the stacked
    score, and the tuned out-of-fold QWK of every base score; returns the latter."""
    papers = papers_with_folds(spark, data_dir)
    base = materialize(spark, stage2_base_scores(spark, data_dir), f"{out_dir}/base_scores",
                       reuse=True, partition_by=["model"]).select("model", "id", "split", "score")
    rows, models = wide_features(base.select("model", "id", "score"), papers)
    write_parquet(ridge_stack_scores(rows, papers, len(models), 1.0), f"{out_dir}/stack_scores")
    train = (base.filter(F.col("split") == "train")
             .join(papers.select("id", "label", "tv"), "id")
             .select("model", "label", F.coalesce(sanitize(F.col("score")), F.lit(0.0)).alias("score")))
    report = tune_cuts(train, ["model"], "label", "score")
    write_parquet(report, f"{out_dir}/base_qwk")
    return report


def stack_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(alpha, seed, subset, cut1..cut4, qwk, chosen): tuned QWK of every alpha and
    seed of the multi-seed stack over the stored scores, and which alpha is chosen
    (highest tuned QWK of the seed-averaged score on tv rows, earlier alpha on ties)."""
    papers = C.papers_tv(spark, data_dir)
    rows, models = wide_features(C.stored(spark, data_dir).select("model", "id", "score"), papers)
    result, _, per_seed = multiseed_from_rows(rows)
    chosen = result.select("alpha").first()["alpha"]
    return seed_qwk(per_seed, rows).withColumn("chosen", F.col("alpha") == F.lit(chosen))
