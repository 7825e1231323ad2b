"""Jobs around the order of the labels: a stack with a probability per class, labels for the class mix it implies, and where a stack errs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.functions.text import is_frontmatter_broad
from kappaflow.operators.calibration import cut_label, tune_cuts
from kappaflow.operators.linear import feature_stats, fold_complements, gram_sums
from kappaflow.operators.metrics import qwk
from kappaflow.operators.ordinal import class_probabilities, fit_cumulative, implied_mix
from kappaflow.operators.passes import CLASSES
from kappaflow.plans import common as C
from kappaflow.plans.features import FOLD_IDS, papers_with_folds
from kappaflow.plans.ingest import enriched_papers
from kappaflow.plans.scores import train_scored, with_subsets
from kappaflow.plans.stacking import ridge_stack, wide_features
from kappaflow.plans.submissions import calibrated_template, write_submission_run
from kappaflow.session import stage
from kappaflow.sources.runs import load_template
from kappaflow.sources.writers import write_parquet

PENALTY = 5.0


def ordinal_probabilities(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """(id, split, p): class probabilities of a cumulative link model on ``x``, out of fold; test rows average the fold models.

    ``rows``: id, split, label, x. ``folds``: id, fold. Where no other fold has training rows, ``p`` is null.
    """
    r = stage(rows.join(folds.select("id", "fold"), "id", "left").select("id", "split", "fold", F.col("label").alias("y"), "x"))
    train = r.where("split = 'train'")
    fits, _ = fold_complements(gram_sums(train.withColumn("g", F.lit("s")), ["g", "fold"], "x", "y"), 1, FOLD_IDS)
    models = []
    if fits:
        width = len(fits["s", 0]) - 2
        means, deviations = np.zeros((len(FOLD_IDS), width)), np.ones((len(FOLD_IDS), width))
        for (_, fold), g in fits.items():
            if g[0, 0] > 0:
                means[fold], deviations[fold] = feature_stats(g)
        own = np.zeros((len(FOLD_IDS), CLASSES))
        for c in train.groupBy("fold", "y").count().collect():
            own[c["fold"], c["y"] - 1] = c["count"]
        models = fit_cumulative(train.select("fold", "y", "x"), means, deviations, own.sum(0) - own, PENALTY)
    # One row with a model per fold, broadcast.
    table = rows.sparkSession.createDataFrame([(0, models)], "__k int, models array<struct<w: array<double>, cuts: array<double>>>")
    usable = F.filter(F.when(F.col("split") == "train", F.array(F.get("models", F.col("fold")))).otherwise(F.col("models")), lambda m: m.isNotNull())
    each = F.transform(usable, lambda m: class_probabilities(F.col("x"), m))
    total = F.aggregate("each", F.array_repeat(F.lit(0.0), CLASSES), lambda s, p: F.zip_with(s, p, lambda a, b: a + b))
    return (r.withColumn("__k", F.lit(0)).join(F.broadcast(table), "__k").select("id", "split", each.alias("each"))
            .select("id", "split", F.when(F.size("each") > 0, F.transform(total, lambda s: s / F.size("each"))).alias("p")))


def ordinal_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, split, p1..p5, score): the stored models' scores stacked into a probability per label and the expected label."""
    papers = papers_with_folds(spark, data_dir)
    rows, _ = wide_features(C.stored(spark, data_dir).select("model", "id", "score"), papers)
    p = [F.col("p")[k] for k in range(CLASSES)]
    return ordinal_probabilities(rows, papers).select(
        "id", "split", *[p[k].alias(f"p{k + 1}") for k in range(CLASSES)], sum((k + 1) * p[k] for k in range(CLASSES)).alias("score"))


def run_ordinal_stack(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the ordinal stack and return its tuned QWK beside that of the ridge stack, on all training rows and those of test venues."""
    scores = ordinal_stack(spark, data_dir)
    write_parquet(scores, f"{out_dir}/scores")
    stacks = (spark.read.parquet(f"{out_dir}/scores").select(F.lit("ordinal_stack").alias("model"), "id", "score")
              .union(ridge_stack(spark, data_dir).select(F.lit("ridge_stack"), "id", "score")))
    rows = with_subsets(train_scored(C.papers_tv(spark, data_dir), stacks.where("score is not null")))
    report = tune_cuts(rows.select("model", "subset", "label", F.round("score", 9).alias("score")), ["model", "subset"], "label", "score")
    write_parquet(report, f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


# ---------------------------------------------------------------- labels for the estimated class mix

def class_shares(counts: DataFrame) -> np.ndarray:
    n = np.array([r["n"] for r in counts.orderBy("label").collect()], dtype=float)
    return n / max(n.sum(), 1)


def estimated_mix_labels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labels of the template, and the mixes (label, estimated, train, tv): of the test papers by estimate, of both sets of training rows."""
    papers, template = C.papers_tv(spark, data_dir), load_template(spark, data_dir)
    train = papers.where("split = 'train'")
    shares, tv = class_shares(C.label_counts(train)), class_shares(C.label_counts(train.where("tv")))
    stacked = stage(template.join(ordinal_stack(spark, data_dir), "id", "left"))
    known = stacked.where("p1 is not null").dropDuplicates(["id"]).select(F.array(*[f"p{k + 1}" for k in range(CLASSES)]).alias("p"))
    mix = implied_mix(stage(known), shares)
    prior = float(shares @ np.arange(1, CLASSES + 1))
    scores = stacked.select("line_no", "id", F.round(F.coalesce("score", F.lit(prior)), 9).alias("score"))
    mixes = spark.createDataFrame([(k + 1, float(mix[k]), float(shares[k]), float(tv[k])) for k in range(CLASSES)],
                                  "label int, estimated double, train double, tv double")
    return calibrated_template(scores, papers, mix.tolist()), mixes


def estimated_mix_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the template ids from the ordinal stack, shared out as its probabilities imply for the test papers."""
    return estimated_mix_labels(spark, data_dir)[0].orderBy("line_no")


def run_estimated_mix_submission(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """The full job: labels as CSV, the mixes, checks against the template and parameters."""
    labels, mixes = estimated_mix_labels(spark, data_dir)
    return write_submission_run(spark, labels, load_template(spark, data_dir), mixes, out_dir,
                                {"strategy": "estimated mix", "score": "ordinal stack"})


# ---------------------------------------------------------------- errors of a stack

def error_slices(rows: DataFrame) -> DataFrame:
    """Quality of ``assigned`` against ``label`` in every slice of (label, assigned, venue, year, abstract, title).

    Rows are counted per slice and pair of labels first, so a slice never meets in one task.
    """
    def named(name, value):
        return F.struct(F.lit(name).alias("slice_by"), value.cast("string").alias("slice"))

    slices = F.array(named("all", F.lit("all")), named("label", F.col("label")), named("venue", F.col("venue")),
                     named("year", F.coalesce(F.col("year").cast("string"), F.lit("na"))),
                     named("abstract", F.when(F.length("abstract") > 20, "long").otherwise("short")),
                     named("front_matter", is_frontmatter_broad(F.col("title"))))
    keys = ["slice_by", "slice"]
    cells = stage(rows.select(F.explode(slices).alias("s"), "label", "assigned").groupBy("s.slice_by", "s.slice", "label", "assigned")
                  .agg(F.count(F.lit(1)).alias("times")))
    times, middle = F.col("times"), F.col("label").between(2, 4)
    confused = middle & F.col("assigned").between(2, 4) & (F.col("label") != F.col("assigned"))
    count = lambda which: F.sum(F.when(which, times).otherwise(0))
    sums = cells.groupBy(*keys).agg(
        F.sum(times).alias("n"), (count(F.col("label") == F.col("assigned")) / F.sum(times)).alias("accuracy"),
        (F.sum(times * (F.col("assigned") - F.col("label"))) / F.sum(times)).alias("bias"), count(middle).alias("n_middle"), count(confused).alias("confused"))
    return (sums.join(qwk(cells, "label", "assigned", by=keys, times="times").select(*keys, "qwk"), keys)
            .select(*keys, "n", "qwk", "accuracy", "bias", "n_middle",
                    F.when(F.col("n_middle") > 0, F.col("confused") / F.col("n_middle")).alias("middle_confused")))


def oof_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the ridge stack errs on training papers: by label, venue, year, length of the abstract and front matter."""
    papers = enriched_papers(spark, data_dir).where("split = 'train'").select("id", "label", "venue", "year", "abstract", "title")
    rows = stage(papers.join(ridge_stack(spark, data_dir).select("id", F.round("score", 9).alias("score")), "id").withColumn("g", F.lit(0)))
    cuts = tune_cuts(rows.select("g", "label", "score"), ["g"], "label", "score").select("g", F.array("cut1", "cut2", "cut3", "cut4").alias("cuts"))
    return error_slices(rows.join(F.broadcast(cuts), "g").withColumn("assigned", cut_label(F.col("score"), F.col("cuts"))))
