"""Spark session helpers shared by jobs, benches and tests."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing, skew splitting and size-checked broadcast joins).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kappaflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for materialized tables and streaming checkpoints.

    It lives under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``). Only a session on a single machine may name
    none: a fresh folder is then created and registered as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="kappaflow-")
        spark.sparkContext.setCheckpointDir(base)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else base
    path = base.rstrip("/") + "/" + name
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def new_folder(spark: SparkSession) -> str:
    """Path of a fresh folder for intermediate files; it goes when the application ends."""
    path = work_dir(spark, "staged") + "/" + uuid.uuid4().hex
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def stage(df, *partition_by: str):
    """Store an intermediate table as Parquet in the shared checkpoint folder.

    Used where a table feeds several branches of a plan: later stages read
    the stored files instead of recomputing everything before it, a lost
    executor does not trigger that recomputation either, the lineage -- and
    with it planning time -- stays short, and unlike an RDD checkpoint every
    reader still gets column pruning and filter pushdown. The table goes when
    the application ends.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
