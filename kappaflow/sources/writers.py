"""Sinks: CSV submissions and materialized Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV; one part file only on request (it funnels through one task)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _complete(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def materialize(spark: SparkSession, df: DataFrame, path: str, reuse: bool = True,
                partition_by=None) -> DataFrame:
    """Write ``df`` to ``path`` unless a complete copy exists; return the stored table.

    A stored table cuts the lineage, so later stages and retried tasks read
    it instead of recomputing everything before it.
    """
    if not (reuse and _complete(spark, path)):
        write_parquet(df, path, partition_by)
    return spark.read.parquet(path)
