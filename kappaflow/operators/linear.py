"""Cross-fitted ridge regression from distributed Gram sums.

For dense features of modest width d (stored scores, embeddings), every
ridge fit -- any fold, any penalty, standardized or not -- is a function of
the sums n, sum x, sum x x', sum y, sum x y over its fitting rows. Spark
computes those sums once per (group, fold): every partition makes one matrix of (d+2)^2 numbers per group,
and the matrices of a group are added up on an executor. The fitting set of fold f is "all folds minus f".
Only d x d systems are solved on the Spark driver; their coefficients return as a
small table and every row is scored with a native array expression.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _gram_fn(group_cols):
    def run(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf.groupby(group_cols, sort=False).indices if group_cols else {(): np.arange(len(pdf))}
            for key, idx in groups.items():
                key = key if isinstance(key, tuple) else (key,)
                rows = pdf["x"].iloc[idx]
                if rows.map(len).nunique() > 1 or key in acc and len(acc[key]) != len(rows.iloc[0]) + 2:
                    raise ValueError(f"vectors of different width in {dict(zip(group_cols, key))}")
                z = np.column_stack([np.ones(len(idx)), np.stack(rows.to_numpy()).astype(float),
                                     pdf["y"].iloc[idx].to_numpy(float)])
                acc[key] = acc.get(key, 0) + z.T @ z
        rows = [(*key, g.reshape(-1).tolist()) for key, g in acc.items()]
        yield pd.DataFrame(rows, columns=[*group_cols, "__gram"])

    return run


def gram_sums(df: DataFrame, group_cols, x: str, y: str) -> dict:
    """{group key tuple: (d+2) x (d+2) matrix of sums of [1, x, y] outer products}.

    The width d may differ between groups; within a group, a vector of another
    width fails the job. The result is bounded by groups x (d+2)^2 numbers,
    whatever the row count.
    """
    group_cols = list(group_cols)
    schema = T.StructType([df.schema[c] for c in group_cols]
                          + [T.StructField("__gram", T.ArrayType(T.DoubleType()))])
    rows = df.select(*group_cols, F.col(x).alias("x"), F.col(y).cast("double").alias("y"))
    parts = rows.mapInPandas(_gram_fn(group_cols), schema)
    summed = (parts.repartition(*group_cols) if group_cols else parts.repartition(1)).mapInPandas(_added(group_cols), schema)
    out = {}
    for r in summed.collect():
        key = tuple(r[c] for c in group_cols)
        if key in out:
            raise ValueError(f"vectors of different width in {dict(zip(group_cols, key))}")
        out[key] = np.array(r["__gram"])
    return {k: v.reshape(math.isqrt(len(v)), -1) for k, v in out.items()}


def _added(group_cols):
    """Add up the matrices of each group; those of another size stay apart."""
    def run(batches):
        sums = {}
        for pdf in batches:
            for *key, gram in pdf.itertuples(index=False):
                key = (*key, len(gram))
                sums[key] = sums.get(key, 0) + gram
        yield pd.DataFrame([(*key[:-1], gram) for key, gram in sums.items()], columns=[*group_cols, "__gram"])

    return run


def deviations(sums: np.ndarray, squares: np.ndarray, n: float) -> tuple[np.ndarray, np.ndarray]:
    """Population deviation of each column (0 becomes 1), and which columns are constant.

    The variance is a difference of sums, so a constant column leaves a rounding
    error instead of 0. What lies below 1e-12 of the mean square is such an error.
    """
    var = squares / n - (sums / n) ** 2
    constant = var <= 1e-12 * squares / n
    return np.where(constant, 1.0, np.sqrt(np.maximum(var, 0.0))), constant


def ridge_from_gram(g: np.ndarray, alpha: float, standardize: bool) -> tuple[np.ndarray, float]:
    """(w, b) minimizing sum (y - b - w.x)^2 + alpha |w|^2 (on z-scores if standardize).

    Standardization uses the fitting rows' mean and population deviation
    (a deviation of 0 becomes 1); coefficients are returned in x units.
    """
    d = g.shape[0] - 2
    n = g[0, 0]
    sx = g[0, 1:d + 1]
    sy = g[0, d + 1]
    sxx = g[1:d + 1, 1:d + 1]
    sxy = g[1:d + 1, d + 1]
    mu = sx / n
    ybar = sy / n
    cxx = sxx - n * np.outer(mu, mu)          # centred cross products
    cxy = sxy - n * mu * ybar
    if standardize:
        sd, constant = deviations(sx, np.diag(sxx), n)
        cxx[constant], cxx[:, constant], cxy[constant] = 0.0, 0.0, 0.0
        a = cxx / np.outer(sd, sd) + alpha * np.eye(d)
        wz = np.linalg.solve(a, cxy / sd)
        w = wz / sd
    else:
        w = np.linalg.solve(cxx + alpha * np.eye(d), cxy)
    b = ybar - float(w @ mu)
    return w, b


def feature_stats(g: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation (0 -> 1) of the features from a Gram matrix."""
    d = g.shape[0] - 2
    n = g[0, 0]
    return g[0, 1:d + 1] / n, deviations(g[0, 1:d + 1], np.diag(g[1:d + 1, 1:d + 1]), n)[0]


def fold_complements(grams: dict, fold_pos: int, folds) -> dict:
    """Turn per-(..., fold) sums into fitting-set sums: total minus the fold."""
    out = {}
    totals = {}
    for key, g in grams.items():
        rest = key[:fold_pos] + key[fold_pos + 1:]
        totals[rest] = totals.get(rest, 0) + g
    for rest, tot in totals.items():
        for f in folds:
            key = rest[:fold_pos] + (f,) + rest[fold_pos:]
            out[key] = tot - grams.get(key, 0)
    return out, totals


def dot_score(x: str, w, b) -> Column:
    """b + w . x as a native expression; ``w`` an array column or literal list."""
    wcol = w if isinstance(w, Column) else F.array(*[F.lit(float(v)) for v in w])
    bcol = b if isinstance(b, Column) else F.lit(float(b))
    return bcol + F.aggregate(F.zip_with(F.col(x), wcol, lambda a, c: a.cast("double") * c),
                              F.lit(0.0), lambda acc, v: acc + v)


def coefficient_table(spark, rows, key_schema: str) -> DataFrame:
    """Small table of fitted models: key columns plus ``w`` (array) and ``b``."""
    return spark.createDataFrame(rows, key_schema + ", w array<double>, b double")
