"""Sharding through fixed virtual slots and a versioned map from slots to shards.

Records hash into slots once and for all. Bytes are added up per slot, and a small map sends
slots to shards. Rebalancing edits the map: only slots that a shard cannot keep move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kappaflow.llm.blocks import table
from kappaflow.session import stage

#: Number of virtual slots. It bounds the map and everything that is computed on it.
SLOTS = 4096


def edited_map(slots: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A map of all ``SLOTS`` slots for ``shards`` shards with nearly equal bytes: ``version``, ``virtual_slot``, ``shard``.

    ``slots`` holds ``virtual_slot`` and ``bytes``; slots without records weigh nothing. Of a
    ``current`` map, every shard keeps its largest slots up to the mean; the others go, largest
    first, to the shard with the fewest bytes. Without one, all slots are dealt out that way.
    """
    spark = slots.sparkSession
    every = (spark.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot")).join(slots, "virtual_slot", "left")
             .select("virtual_slot", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))
    if current is None:
        kept = every.withColumn("shard", F.lit(None).cast("int"))
        version = F.lit(1)
    else:
        mean = every.agg(F.sum("bytes")).first()[0] / shards
        order = Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot")
        kept = (every.join(current.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left")
                .withColumn("upto", F.sum("bytes").over(order))
                .withColumn("shard", F.when((F.col("old") < shards) & (F.col("upto") <= mean), F.col("old")))
                .select("virtual_slot", "bytes", "shard"))
        version = F.lit(current.agg(F.max("version") + 1).first()[0])
    held = {r["shard"]: r["load"] for r in kept.groupBy("shard").agg(F.sum("bytes").alias("load")).collect()}
    loads = F.array(*(F.struct(F.lit(load).cast("long").alias("load"), F.lit(shard).alias("shard"))
                      for load, shard in sorted((held.get(k, 0), k) for k in range(shards))))
    # One row with at most SLOTS entries; each goes to the first of the shards, which are kept in order of their load.
    free = kept.where("shard is null").agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), False).alias("free"))
    dealt = free.withColumn("loads", loads).select(F.expr("""
        aggregate(free, named_struct('loads', loads, 'out', cast(array() as array<struct<virtual_slot: int, shard: int>>)),
                  (s, x) -> named_struct(
                      'loads', array_sort(array_append(slice(s.loads, 2, size(s.loads)),
                                                       named_struct('load', s.loads[0].load + x.bytes, 'shard', s.loads[0].shard))),
                      'out', array_append(s.out, named_struct('virtual_slot', x.virtual_slot, 'shard', s.loads[0].shard))),
                  s -> s.out)""").alias("out")).select(F.inline("out"))
    return kept.where("shard is not null").select("virtual_slot", "shard").union(dealt).select(
        version.cast("int").alias("version"), "virtual_slot", "shard")


def store_map(slot_map: DataFrame, path: str) -> None:
    """Add a version of the map to the stored ones, which stay readable."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def latest_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored version of a map."""
    maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    return maps.where(F.col("version") == maps.agg(F.max("version")).first()[0])


def sized_records(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32`` and ``virtual_slot`` of every record."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("virtual_slot"))


def sharded(docs: DataFrame, shards: int, slot_map: DataFrame | None = None) -> DataFrame:
    """Give every record a shard, with nearly the same bytes in all shards, and a place in it.

    ``docs`` needs ``doc_id`` and ``text`` (null counts as empty). ``slot_map`` is a stored map;
    without one, a first map is made from the records. Returns ``doc_id``, ``size``, ``text_crc32``,
    ``law`` ('bytes'), ``shard``, ``slot`` (place in the shard, gapless from 0), ``grown_shard`` (null: how records move
    depends on their sizes) and ``virtual_slot``. Records are numbered per virtual slot, so
    no task sorts a shard. Equal texts may go to different shards.
    """
    rows = stage(sized_records(docs))
    slots = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    slot_map = stage(slot_map if slot_map is not None else edited_map(slots.drop("n"), shards))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("n")
    placed = slots.join(slot_map, "virtual_slot").select("virtual_slot", "shard", before.alias("before"))
    order = Window.partitionBy("virtual_slot").orderBy("doc_id")
    return (rows.withColumn("place", F.row_number().over(order) - 1).join(placed, "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("place")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table in 24 shards."""
    return sharded(table(spark, data_dir, "documents"), 24)
