"""From raw documents to packed training sequences: quality, duplicates, source mix, packing.

Every stage is stored before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.llm.blocks import table, with_ids
from kappaflow.llm.exact_duplicates import exact_duplicates
from kappaflow.llm.mixing import mixed_sources
from kappaflow.llm.near_duplicates import near_duplicates
from kappaflow.llm.packing import pack_documents
from kappaflow.llm.quality import score_quality
from kappaflow.session import stage

#: Differs from the seeds of the mix, so that rounding does not depend on a document's place in it.
ROUNDING_SEED = 29


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the folder's labels, rejects.

    Where the labels teach it nothing, as when there are none or all are alike, every text has the same score
    and all documents stay.
    """
    scores = stage(score_quality(docs, table(spark, data_dir, "labels")))
    if scores.agg(F.min("score").eqNullSafe(F.max("score"))).first()[0]:
        return docs
    return with_ids(docs, scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one row of it where rows with an id are repeated."""
    left = with_ids(docs, exact_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")
    several = stage(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if several.isEmpty():
        return left
    once = with_ids(left, several, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return with_ids(left, several, "doc_id", "left_anti").union(once)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts: five-word shingles, a similarity of 0.8 or more."""
    return with_ids(docs, near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources hold their target shares.

    A document comes as often as the mix takes its words. A fraction is rounded up with a chance of its
    size, by a hash of the id, so that totals meet the targets on average whatever the lengths. Rows that
    repeat a ``doc_id`` share its words; rows without one cannot be told apart and come once.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit(ROUNDING_SEED)), F.lit(1 << 32)) / F.lit(1 << 32)
    times = F.floor(F.sum("taken") / F.sum("size") + chance).cast("int").alias("times")
    taken = mixed_sources(docs).where("size > 0 and doc_id is not null").groupBy("doc_id").agg(times)
    copies = taken.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc_id")
    return with_ids(docs, copies, "doc_id").union(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into training sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the pieces of the packed sequences."""
    docs = table(spark, data_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir))
    return docs
