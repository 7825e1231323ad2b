"""Near-duplicate vectors: int8 tile products with error bounds, full precision only where they leave doubt."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.llm.blocks import components, in_groups, spanning_tree, table, tiled
from kappaflow.session import stage

BLOCK_ROWS = 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as whole numbers within -127..127 with a scale each, and the length of what rounding took away."""
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def linked_pairs(unit_a: np.ndarray, unit_b: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of the pairs of unit rows whose cosine is at least ``threshold``.

    With u = q + e for every row, u.v - q.r = q.f + e.v, which is at most
    (1 + |e|) |f| + |e|. Pairs whose product lies farther than that from the
    threshold are decided; the others are computed again in double precision.
    Products of whole numbers are exact in single precision below 2 ** 24, so for
    up to 1040 components; wider rows are multiplied in double precision.
    """
    (qa, sa, ea), (qb, sb, eb) = quantised(unit_a), quantised(unit_b)
    kind = np.float32 if unit_a.shape[1] <= 1040 else np.float64
    near = (qa.astype(kind) @ qb.astype(kind).T).astype(np.float64) * sa[:, None] * sb
    bound = (1 + ea)[:, None] * eb + ea[:, None] + 1e-12
    out = near - bound >= threshold
    rows, cols = np.nonzero(~out & (near + bound >= threshold))
    for at in range(0, len(rows), 1 << 16):
        r, c = rows[at:at + (1 << 16)], cols[at:at + (1 << 16)]
        out[r, c] = np.einsum("ij,ij->i", unit_a[r], unit_b[c]) >= threshold
    return out


def _tile(threshold: float):
    def work(rows: pa.Table) -> pa.Table | None:
        order = np.argsort(rows["vec_id"].to_numpy())
        ids, copies = rows["vec_id"].to_numpy()[order], rows["copies"].to_numpy()[order]
        home = rows["home"].to_numpy()[order]
        values = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)[order]
        # Scaled by the largest component first, so that squares of extreme values neither overflow nor vanish.
        values /= np.abs(values).max(1, keepdims=True)
        unit = values / np.linalg.norm(values, axis=1, keepdims=True)
        p, q = rows["p"][0].as_py(), rows["q"][0].as_py()
        links = np.zeros((len(ids), len(ids)), bool)
        one, two = np.flatnonzero(home == p), np.flatnonzero(home == q)
        if not len(one) or not len(two):
            return None
        links[np.ix_(one, two)] = linked_pairs(unit[one], unit[two], threshold)
        links |= links.T
        np.fill_diagonal(links, False)
        root = ids[spanning_tree(len(ids), lambda row, others: links[row, others])]
        found = links @ copies
        keep = found > 0
        return pa.table({"vec_id": ids[keep], "found": found[keep].astype(np.int64), "root": root[keep]})
    return work


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    ``vectors`` needs ``vec_id`` (unique), ``embedding`` and ``label``. Returns per
    vector ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id reachable, itself included) and ``kept`` (it is that vector). Without an id or a label, or with
    a vector that is null, empty, all zero or has null or non-finite components, a row links with
    nothing; so do vectors of different width. Equal vectors are compared once and counted in full.
    Every pair of a label is compared, in tiles of bounded size.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("vector"))
    sound = F.expr("size(vector) > 0 and exists(vector, x -> x <> 0) and "
                   "forall(vector, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))")
    rows = rows.withColumn("vector", F.when(F.expr("vec_id is not null and label is not null") & sound, F.transform("vector", lambda x: x + F.lit(0).cast("float"))))
    classes = stage(rows.where("vector is not null").groupBy("label", "vector")
                    .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                    .withColumn("width", F.size("vector")))
    groups = classes.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    tiles = tiled(classes.join(groups, ["label", "width"]), "vec_id", F.col("blocks")).drop("blocks")
    found = stage(in_groups(tiles, ["label", "width", "p", "q"], _tile(threshold), "vec_id long, found long, root long"))
    counts = found.groupBy("vec_id").agg(F.sum("found").alias("found"))
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "vec_id")
    known = (classes.join(counts, "vec_id", "left").join(roots, "vec_id", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "vec_id").alias("component_id")))
    return (rows.join(known, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table within each label."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
