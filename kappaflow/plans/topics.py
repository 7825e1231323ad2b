"""Topic jobs: online LDA over training title words, dominant topic by label, top terms."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.operators.tfidf import indexed_vocabulary, sparse_features, stage_vectors
from kappaflow.plans.features import papers_with_folds
from kappaflow.plans.text_models import topic_term_counts
from kappaflow.session import stage

N_TOPICS = 5
TOPIC_SEED = 42


def fit_topics(spark: SparkSession, data_dir: str, k: int = N_TOPICS, seed: int = TOPIC_SEED, stop_words=None):
    """(model, numbered vocabulary, per-paper count vectors with labels)."""
    counts = stage(topic_term_counts(spark, data_dir, stop_words).select(F.lit(0).alias("fold"), "id", "term", F.col("tf").cast("double").alias("weight")))
    vocab = stage(indexed_vocabulary(counts.select("fold", "term").distinct()))
    width = vocab.groupBy("fold").agg(F.count(F.lit(1)).alias("dim"))
    labels = papers_with_folds(spark, data_dir).select("id", "label")
    data = stage_vectors(sparse_features(counts, vocab, width).join(labels, "id").select("id", "label", "features"))
    # 20 batches of half the papers each: about ten passes.
    model = LDA(k=k, seed=seed, optimizer="online", maxIter=20, subsamplingRate=0.5, featuresCol="features").fit(data)
    return model, vocab, data


def topic_mixtures(model, data: DataFrame) -> DataFrame:
    """(id, label, mixture, topic): mixture per paper and its 1-based dominant topic (first on ties)."""
    mix = model.transform(data).select("id", "label", vector_to_array("topicDistribution").alias("mixture"))
    return mix.withColumn("topic", F.array_position("mixture", F.array_max("mixture")).cast("int"))


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, label, n): papers per dominant topic and relevance label, zero-filled."""
    model, _, data = fit_topics(spark, data_dir)
    return topic_report_from(spark, topic_mixtures(model, data))


def topic_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """(topic, rank, term, weight): the n heaviest words of each topic."""
    model, vocab, _ = fit_topics(spark, data_dir)
    return topic_terms_from(model, vocab, n)


def topic_terms_from(model, vocab: DataFrame, n: int = 10) -> DataFrame:
    # Of equally heavy words the first in the vocabulary come first, which is in code point order.
    heaviest = (model.describeTopics(n)
                .select((F.col("topic") + 1).cast("int").alias("topic"), F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("at", "e")))
    return (heaviest.join(vocab, F.col("e.termIndices") == F.col("idx"))
            .select("topic", (F.col("at") + 1).cast("int").alias("rank"), "term", F.col("e.termWeights").alias("weight")))


def run_topics(spark: SparkSession, data_dir: str, out_dir: str, stop_words=None) -> DataFrame:
    """Fit the topics once; store the stop words left out, each paper's mixture, the report and the top terms."""
    stop_words = stop_words if stop_words is not None else StopWordsRemover.loadDefaultStopWords("english")
    model, vocab, data = fit_topics(spark, data_dir, stop_words=stop_words)
    mix = topic_mixtures(model, data)
    spark.createDataFrame([(w,) for w in stop_words], "term string").write.mode("overwrite").parquet(f"{out_dir}/stop_words")
    mix.write.mode("overwrite").parquet(f"{out_dir}/mixtures")
    report = topic_report_from(spark, mix)
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    topic_terms_from(model, vocab).write.mode("overwrite").parquet(f"{out_dir}/terms")
    return report


def topic_report_from(spark: SparkSession, mix: DataFrame) -> DataFrame:
    grid = spark.createDataFrame([(t, c) for t in range(1, N_TOPICS + 1) for c in range(1, 6)],
                                 "topic int, label int")
    counts = mix.groupBy("topic", "label").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["topic", "label"], "left")
            .select("topic", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
