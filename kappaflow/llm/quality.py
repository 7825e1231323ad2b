"""Text quality: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.llm.blocks import hashed_sample, table
from kappaflow.session import stage

#: Most labelled rows that a classifier is fitted on, taken by a hash of their ids.
TRAIN_ROWS = 20_000
TREES, DEPTH, RATE, BINS, LEAF_ROWS = 80, 4, 0.15, 64, 10

#: Byte classes whose shares describe a text.
_CLASSES = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "above_ascii": range(128, 256),
    "stop": b".,;:", "emphasis": b"!?", "bracket": b"()[]{}<>", "quote": b"'\"`", "rule": b"|-_=+/\\~^", "symbol": b"#$%&*@",
    "control": [*range(9), *range(14, 32), 127],
}
STATISTICS = ["log_words", "log_bytes", "mean_word", "longest_word", "distinct_words", "top_word", "same_as_last", "odd_ends",
              "line_words", "distinct_lines", "stopped_lines", *_CLASSES]


def statistics(text: bytes) -> list[float]:
    """Numbers that describe a whole text, in the order of ``STATISTICS``; zeros where there is nothing to measure."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    n, size = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    held = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        np.log1p(len(words)), np.log1p(len(text)), sum(map(len, words)) / n, float(max(map(len, words), default=0)),
        len(counts) / n, max(counts.values(), default=0) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(w[-1] in b"!#$%&*|@" for w in words) / n,
        len(words) / max(1, len(lines)), len(set(lines)) / max(1, len(lines)),
        sum(x.rstrip()[-1] in b".!?" for x in lines) / max(1, len(lines)),
        *(held[list(c)].sum() / size for c in _CLASSES.values()),
    ]


@dataclass
class Trees:
    """Fitted trees as flat arrays: node i tests ``feature[i]`` <= ``cut[i]`` and goes on to child or child + 1."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows walk down a tree together."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(DEPTH):
                at = np.where(self.child[at] < 0, at, self.child[at] + (x[rows, self.feature[at]] > self.cut[at]))
            total += self.value[at]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on the logistic loss; splits are searched on histograms of at most ``BINS`` values a column."""
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.empty(0) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1) if x.shape[1] else x.astype(int)
    flat = binned + np.arange(x.shape[1]) * BINS
    feature, cut, child, value, roots = [], [], [], [], []
    total = np.full(len(y), start)

    def node() -> int:
        for column, empty in ((feature, 0), (cut, 0.0), (child, -1), (value, 0.0)):
            column.append(empty)
        return len(value) - 1

    for _ in range(TREES if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        roots.append(node())
        level = [(roots[-1], np.arange(len(y)))]
        for depth in range(DEPTH + 1):
            below = []
            for at, rows in level:
                g, h = slope[rows].sum(), bend[rows].sum()
                value[at] = RATE * g / (h + 1)
                if depth < DEPTH and len(rows) >= 2 * LEAF_ROWS:
                    sums = [np.bincount(flat[rows].ravel(), w, x.shape[1] * BINS).reshape(-1, BINS).cumsum(1)
                            for w in (np.repeat(slope[rows], x.shape[1]), np.repeat(bend[rows], x.shape[1]), None)]
                    left_g, left_h, n = sums
                    gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g ** 2 / (h + 1)
                    gain[(n < LEAF_ROWS) | (len(rows) - n < LEAF_ROWS)] = 0
                    column, place = np.unravel_index(gain.argmax(), gain.shape)
                    if gain[column, place] > 1e-6:
                        feature[at], cut[at], child[at] = int(column), float(cuts[column][place]), node()
                        node()
                        left = binned[rows, column] <= place
                        below += [(child[at], rows[left]), (child[at] + 1, rows[~left])]
                        continue
                total[rows] += value[at]
            level = below
    return Trees(*(np.array(a) for a in (feature or [0], cut or [0.0], child or [-1], value or [0.0])), np.array(roots, int), start)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text as an array of floats; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(statistics(x.as_py()), np.float32) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], names=["doc_id", "x"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(run, "doc_id long, x array<float>")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept away from training: a quarter of all ids, by CRC-32 of their decimal text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, accept: float = 0.7) -> DataFrame:
    """Score every text for quality with a classifier fitted on labelled documents of the same table.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality`` (0 or 1; rows with null are
    not used). At most ``TRAIN_ROWS`` labelled rows that are not held out are used, chosen by a hash; a score depends on the text alone.
    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``accept`` on). Null and empty
    texts are scored as such. Without any labels, or with labels of one kind, all scores are equal. Repeated rows of
    ``docs`` are scored one by one; an empty table gives an empty result.
    """
    known = stage(text_statistics(docs))
    marks = labels.select("doc_id", F.col("quality").cast("int").alias("y")).where("y in (0, 1)")
    sample = hashed_sample(known.join(marks.where(~held_out()), "doc_id"), "doc_id", TRAIN_ROWS).select("x", "y").toPandas()
    x = np.stack(sample["x"]) if len(sample) else np.empty((0, len(STATISTICS)), np.float32)
    trees = fit_trees(x.astype(np.float64), sample["y"].to_numpy(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.scores(rows))], names=["doc_id", "score"])

    return (known.mapInArrow(run, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
