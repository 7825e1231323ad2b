"""Earlier submissions and the hidden test key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.sources.tables import read_table


def run_labels(past: DataFrame) -> DataFrame:
    """One label per (run, id): the row with the smallest line_no (then label)."""
    return (past.groupBy("run", "id")
            .agg(F.min(F.struct("line_no", "label")).alias("v"))
            .select("run", "id", F.col("v.label").alias("label")))


def load_run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_labels(read_table(spark, data_dir, "past_submissions"))


def load_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_key")


def load_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submission_template").select("line_no", "id")
