"""Comparisons of every pair of columns, such as models or runs, over the rows that both have.

Values are gathered per row first. Each partition then makes matrix products over its rows, so the
pairs themselves are never written out, row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kappaflow.operators.passes import summed

ROWS_AT_ONCE = 1 << 12


def _by_row(rows: DataFrame, numbers: DataFrame, keys: list[str], value) -> DataFrame:
    """One row per id: the numbers of its columns and their values. ``numbers`` has one row for each column."""
    return (rows.join(F.broadcast(numbers), keys).groupBy("id").agg(F.collect_list(F.struct("at", value.cast("double").alias("value"))).alias("held"))
            .select(F.col("held.at").alias("at"), F.col("held.value").alias("value")))


def _tables(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values (0 where missing) and marks of the present ones, a few thousand rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            row = np.repeat(np.arange(part.num_rows), part.column(0).value_lengths().to_numpy())
            at = part.column(0).flatten().to_numpy()
            x, there = np.zeros((part.num_rows, width)), np.zeros((part.num_rows, width))
            x[row, at], there[row, at] = part.column(1).flatten().to_numpy(), 1
            yield x, there


def correlations(scores: DataFrame, names: list[str]) -> list[tuple[str, str, int, float | None]]:
    """(name, later name, n, r): Pearson correlation of ``scores`` (name, id, score) for every pair of ``names``.

    ``n`` counts the ids that both have. ``r`` is null for fewer than two of them or if either side is constant there.
    """
    width = len(names)
    numbers = scores.groupBy("name").agg(F.avg("score").alias("middle")).join(
        scores.sparkSession.createDataFrame([(m, i) for i, m in enumerate(names)], "name string, at int"), "name")
    # Sums of squares lose less when values lie around 0.
    rows = _by_row(scores, numbers, ["name"], F.col("score") - F.col("middle"))

    def partial(batches, _):
        total = np.zeros((4, width, width))
        for x, there in _tables(batches, width):
            total += [there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x]
        return total

    n, x, xx, xy = summed(rows, partial, np.zeros(0)).reshape(4, width, width)
    out = []
    for a, b in zip(*np.triu_indices(width, 1)):
        count = n[a, b]
        spread = [xx[i, j] - x[i, j] ** 2 / max(count, 1) for i, j in ((a, b), (b, a))]
        constant = any(s <= 1e-12 * max(xx[i, j], 1e-300) for s, (i, j) in zip(spread, ((a, b), (b, a))))
        r = None if count < 2 or constant else float((xy[a, b] - x[a, b] * x[b, a] / count) / np.sqrt(spread[0] * spread[1]))
        out.append((names[a], names[b], int(count), r))
    return out


def cell_counts(labels: DataFrame) -> DataFrame:
    """(name_a, name_b, a, b, n): how many ids ``labels`` (name, id, label) label ``a`` under one name and ``b`` under a later one."""
    spark = labels.sparkSession
    kinds = sorted((r["name"], r["label"]) for r in labels.select("name", "label").distinct().collect())
    numbers = spark.createDataFrame([(*k, i) for i, k in enumerate(kinds)], "name string, label int, at int")

    def partial(batches, _):
        total = np.zeros((len(kinds), len(kinds)))
        for _, there in _tables(batches, len(kinds)):
            total += there.T @ there
        return total

    counts = summed(_by_row(labels, numbers, ["name", "label"], F.lit(1)), partial, np.zeros(0)).reshape(len(kinds), -1)
    cells = [(kinds[i][0], kinds[j][0], kinds[i][1], kinds[j][1], int(counts[i, j]))
             for i, j in zip(*np.nonzero(counts)) if kinds[i][0] < kinds[j][0]]
    return spark.createDataFrame(cells, "name_a string, name_b string, a int, b int, n long")
