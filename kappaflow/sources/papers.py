"""Paper exports: current version per id, validation, cleaning.

The raw export repeats rows, re-exports edited versions later and delivers
some rows late. The current version of an id is its row with the latest
``ingested_at``; ties keep the row smallest in (title, venue, year, authors,
doi, label, split) with nulls first. It is computed with one ``min`` over a
struct per id, which Spark aggregates partially on the map side, so repeated
and hot ids are combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kappaflow.functions import text as tx
from kappaflow.sources.tables import PAPERS, read_csv, read_table

TEST_SPLITS = ("public", "private")
SPLITS = ("train",) + TEST_SPLITS
LABELS = (1, 2, 3, 4, 5)

_VERSION_FIELDS = ["title", "venue", "year", "authors", "doi", "label", "split"]


def current_versions(raw: DataFrame) -> DataFrame:
    """One row per id: the current raw version (exact duplicates count once)."""
    key = F.struct(
        (-F.unix_micros("ingested_at")).alias("neg_ts"),
        *[F.col(c) for c in _VERSION_FIELDS],
        F.col("ingested_at"),
    )
    return (raw.groupBy("id").agg(F.min(key).alias("v"))
            .select("id", *[F.col("v")[c].alias(c) for c in _VERSION_FIELDS + ["ingested_at"]]))


def reject_reason(split: Column, label: Column) -> Column:
    """Why a current version is quarantined, or null when it is valid."""
    valid_label = label.isNotNull() & label.between(1, 5)
    return (F.when(split.isNull() | ~split.isin(*SPLITS), F.lit("bad_split"))
            .when((split == "train") & ~F.coalesce(valid_label, F.lit(False)), F.lit("bad_label"))
            .when(split.isin(*TEST_SPLITS) & label.isNotNull(), F.lit("bad_label")))


def clean_columns(cur: DataFrame) -> DataFrame:
    """Defaults filled, venue key, year coerced; the accepted-paper layout."""
    return cur.select(
        "id",
        F.coalesce("title", F.lit("")).alias("title"),
        tx.venue_key(F.col("venue")).alias("venue"),
        tx.parse_year(F.col("year")).alias("year"),
        F.coalesce("authors", F.lit("")).alias("authors"),
        F.coalesce("doi", F.lit("")).alias("doi"),
        F.col("label").cast("int").alias("label"),
        "split",
        "ingested_at",
    )


def split_current(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted clean papers, rejected ids with reasons) from raw exports."""
    cur = current_versions(raw).withColumn("reason", reject_reason(F.col("split"), F.col("label")))
    accepted = clean_columns(cur.filter(F.col("reason").isNull()))
    rejected = cur.filter(F.col("reason").isNotNull()).select(
        "id", "reason", "split", F.col("label").cast("int").alias("label"), "ingested_at")
    return accepted, rejected


def accepted_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean current record of every accepted paper."""
    return split_current(read_table(spark, data_dir, "papers"))[0]


def csv_papers(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Raw paper rows from one set of CSV files per split; ``paths`` maps split to path."""
    columns = T.StructType([f for f in PAPERS if f.name != "split"])
    parts = [read_csv(spark, path, columns).withColumn("split", F.lit(split)) for split, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def with_tv(papers: DataFrame) -> DataFrame:
    """Add ``is_test`` and ``tv``: a row's venue key occurs among test rows."""
    test_venues = (papers.filter(F.col("split").isin(*TEST_SPLITS))
                   .select("venue").distinct().withColumn("tv", F.lit(True)))
    return (papers.join(test_venues, "venue", "left")
            .withColumn("tv", F.coalesce("tv", F.lit(False)))
            .withColumn("is_test", F.col("split").isin(*TEST_SPLITS)))


def training_rows(papers: DataFrame) -> DataFrame:
    return papers.filter(F.col("split") == "train")


def test_rows(papers: DataFrame) -> DataFrame:
    return papers.filter(F.col("split").isin(*TEST_SPLITS))
