"""Inputs shared by many jobs, derived from the raw tables with Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.functions.text import is_frontmatter_broad
from kappaflow.operators.calibration import counts_target
from kappaflow.operators.folds import base_folds
from kappaflow.session import stage
from kappaflow.sources.papers import LABELS, accepted_papers, with_tv
from kappaflow.sources.scores import load_stored_scores, sanitize


def papers_tv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted papers with ``tv`` and ``is_test`` flags (stored once per call)."""
    return stage(with_tv(accepted_papers(spark, data_dir)))


def label_counts(train: DataFrame) -> DataFrame:
    """(label, n) over classes 1..5, zero-filled."""
    spark = train.sparkSession
    classes = spark.createDataFrame([(c,) for c in LABELS], "label int")
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return (classes.join(counts, "label", "left")
            .select("label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def tv_target(papers: DataFrame) -> DataFrame:
    """Exact calibration target: label counts of training rows of test venues."""
    train_tv = papers.filter((F.col("split") == "train") & F.col("tv"))
    return counts_target(label_counts(train_tv))


def train_target(papers: DataFrame) -> DataFrame:
    return counts_target(label_counts(papers.filter(F.col("split") == "train")))


def with_folds(papers: DataFrame) -> DataFrame:
    """Accepted papers plus the base-seed fold (null on test rows)."""
    folds = base_folds(papers.filter(F.col("split") == "train"))
    return papers.join(folds, "id", "left")


def mean_test_score(stored: DataFrame) -> DataFrame:
    """(id, score): mean sanitized current test score over stored models, 9 places."""
    return (stored.filter(F.col("split") == "test").groupBy("id")
            .agg(F.round(F.avg(sanitize(F.col("score"))), 9).alias("score")))


def mean_train_score(stored: DataFrame) -> DataFrame:
    """(id, score): mean sanitized current train (out-of-fold) score, 9 places."""
    return (stored.filter(F.col("split") == "train").groupBy("id")
            .agg(F.round(F.avg(sanitize(F.col("score"))), 9).alias("score")))


def scored_template(template: DataFrame, scores: DataFrame) -> DataFrame:
    """Template rows with their score; the job fails if any id has none."""
    joined = template.join(scores, "id", "left")
    return joined.withColumn(
        "score", F.when(F.col("score").isNull(),
                        F.raise_error(F.concat(F.lit("template id without a score: "),
                                               F.col("id").cast("string"))))
        .otherwise(F.col("score")))


def override_frontmatter(labelled: DataFrame, papers: DataFrame, label: str = "label") -> DataFrame:
    """Rows whose accepted title matches the broad front-matter rule get label 1."""
    flags = papers.select("id", is_frontmatter_broad(F.col("title")).alias("__fm"))
    return (labelled.join(flags, "id", "left")
            .withColumn(label, F.when(F.coalesce("__fm", F.lit(False)), F.lit(1))
                        .otherwise(F.col(label)).cast("int"))
            .drop("__fm"))


def stored(spark: SparkSession, data_dir: str, exclude=None) -> DataFrame:
    """Current scores of the usable models (stored once per call)."""
    return stage(load_stored_scores(spark, data_dir, exclude))
