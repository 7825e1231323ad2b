"""Declared schemas of the raw tables and their readers.

Every table is read with an explicit schema so that a drifting export fails
loudly instead of silently changing types. Readers only declare the scan;
Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAPERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("doi", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

ABSTRACTS = T.StructType([
    T.StructField("paper_key", T.StringType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PAPER_VECTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("encoder", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("vec", T.ArrayType(T.FloatType())),
    T.StructField("computed_at", T.TimestampType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SUBMISSION_TEMPLATE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

HOLDOUT_KEY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("board", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

PAST_SUBMISSIONS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
])

TOKEN_STATES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("encoder", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("mask", T.IntegerType()),
    T.StructField("state", T.ArrayType(T.FloatType())),
    T.StructField("computed_at", T.TimestampType()),
])

ENCODER_TOKENS = T.StructType([
    T.StructField("encoder", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("vec", T.ArrayType(T.FloatType())),
])

TEXT_REGRESSORS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("encoder", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "papers": PAPERS,
    "abstracts": ABSTRACTS,
    "paper_vectors": PAPER_VECTORS,
    "model_scores": MODEL_SCORES,
    "submission_template": SUBMISSION_TEMPLATE,
    "holdout_key": HOLDOUT_KEY,
    "past_submissions": PAST_SUBMISSIONS,
    "token_states": TOKEN_STATES,
    "encoder_tokens": ENCODER_TOKENS,
    "text_regressors": TEXT_REGRESSORS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table by name from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with the types of ``schema``, finding its columns by header name.

    Quoted fields may hold commas, doubled quotes and line breaks; an empty field is
    null. A missing path or column, a value of another type, or a file whose header
    differs from that of its neighbours fails the job. A file with line breaks in
    fields cannot be split between tasks, so large exports should come in many files.
    """
    options = {"header": True, "escape": '"', "multiLine": True}
    names = spark.read.options(**options).csv(path).columns
    missing = [c for c in schema.names if c not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    types = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in names])
    return (spark.read.options(**options, enforceSchema=False, mode="FAILFAST").schema(types).csv(path)
            .select(*schema.names))
