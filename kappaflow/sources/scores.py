"""Stored model scores: the current score per (model, paper).

Rescoring writes a new row; the latest ``scored_at`` wins and ties keep the
greatest score (NaN counts greatest, as in Spark's ordering). A model is
usable only when its current rows cover both the training half (out-of-fold
scores) and the test half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.sources.tables import read_table


def current_scores(raw: DataFrame) -> DataFrame:
    """(model, id, split, fold, score, scored_at): latest row per (model, id)."""
    return (raw.groupBy("model", "id")
            .agg(F.max(F.struct("scored_at", "score", "split", "fold")).alias("v"))
            .select("model", "id", F.col("v.split").alias("split"), F.col("v.fold").alias("fold"),
                    F.col("v.score").alias("score"), F.col("v.scored_at").alias("scored_at")))


def model_halves(current: DataFrame) -> DataFrame:
    """Per model: whether its current rows have a train and a test half."""
    return current.groupBy("model").agg(
        F.max((F.col("split") == "train").cast("int")).cast("boolean").alias("has_train"),
        F.max((F.col("split") == "test").cast("int")).cast("boolean").alias("has_test"))


def usable_models(current: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    halves = model_halves(current).filter(F.col("has_train") & F.col("has_test"))
    if exclude:
        halves = halves.filter(~F.col("model").isin(*exclude))
    return halves.select("model")


def skipped_models(current: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Models dropped from stacking and why (excluded, no train or no test half)."""
    excl = F.col("model").isin(*exclude) if exclude else F.lit(False)
    return (model_halves(current)
            .withColumn("reason", F.when(excl, "excluded")
                        .when(~F.col("has_train"), "no_train_half")
                        .when(~F.col("has_test"), "no_test_half"))
            .filter(F.col("reason").isNotNull()).select("model", "reason"))


def stored_scores(raw: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Current rows of the usable models: (model, id, split, fold, score)."""
    cur = current_scores(raw)
    return (cur.join(usable_models(cur, exclude), "model", "left_semi")
            .select("model", "id", "split", "fold", "score"))


def load_stored_scores(spark: SparkSession, data_dir: str,
                       exclude: list[str] | None = None) -> DataFrame:
    return stored_scores(read_table(spark, data_dir, "model_scores"), exclude)


def sanitize(score: Column) -> Column:
    """NaN and both infinities become 0 (null stays null)."""
    return F.when(F.isnan(score) | (F.abs(score) == float("inf")), F.lit(0.0)).otherwise(score)


def is_finite(score: Column) -> Column:
    return score.isNotNull() & ~F.isnan(score) & (F.abs(score) != float("inf"))
