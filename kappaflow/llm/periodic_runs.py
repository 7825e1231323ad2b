"""Stretches of texts that repeat themselves, found with string synchronising sets.

A run is a stretch of words with a period: words that far apart are equal, and no neighbour continues it. Periods
under ``DIRECT`` are found by comparing shifted words. For longer ones, a hash picks positions at scales of 1, 2, 4, ... words
so that equal surroundings are picked alike. Two picked positions with equal surroundings propose their distance as
a period. Inside stretches of a much shorter period too many positions are alike, so none is picked there; the ends
of such stretches propose periods instead. Every proposal is extended as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kappaflow.llm.words import WordHashes, mixed

#: Three times the first scale, 4 words.
DIRECT = 12
WORDS_AT_ONCE = 1 << 18


class Windows:
    """Hashes of all windows of 1, 2, 4, ... words, to compare stretches of any length in few steps."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.levels = [words]
        while 2 << len(self.levels) <= 2 * longest:
            half, size = self.levels[-1], 1 << (len(self.levels) - 1)
            # Windows that reach beyond the end equal no other.
            after = np.concatenate([half[size:], mixed(np.arange(size, dtype=np.uint64) + np.uint64(len(self.levels) << 40))])
            self.levels.append(mixed(half * np.uint64(0x9E3779B97F4A7C15) + after))

    def extended(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the stretch around ``at`` and ``at + period`` in which words ``period`` apart are equal."""
        size = len(self.levels[0])
        right, left = at.copy(), at.copy()
        for level, hashes in reversed(list(enumerate(self.levels))):
            step, open_r, open_l = 1 << level, np.arange(len(at)), np.arange(len(at))
            while len(open_r):  # more than once only at the highest level
                a = right[open_r]
                open_r = open_r[(a + period[open_r] < size) & (hashes[a] == hashes[np.minimum(a + period[open_r], size - 1)])]
                right[open_r] += step
            while len(open_l):
                a = left[open_l] - step
                open_l = open_l[(a >= 0) & (hashes[a] == hashes[np.minimum(a + period[open_l], size - 1)])]
                left[open_l] -= step
        return left, right + period


def _synchronising(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Positions at which the least hash of the next ``scale`` + 1 windows stands first or last."""
    least, width = hashes, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least == hashes[:len(least)]) | (least == hashes[scale:]))


def _equal_contexts(places: np.ndarray, contexts: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places with equal contexts, 3 to 6 scales apart, as place and distance."""
    order = np.lexsort((places, contexts))
    places, contexts = places[order], contexts[order]
    at, period, ahead = [], [], 1
    alive = np.arange(len(places))
    while True:
        alive = alive[alive + ahead < len(places)]
        distance = places[alive + ahead] - places[alive]
        near = (contexts[alive + ahead] == contexts[alive]) & (distance < 6 * scale)
        alive, distance = alive[near], distance[near]
        if not len(alive):
            return np.concatenate([np.empty(0, np.int64), *at]), np.concatenate([np.empty(0, np.int64), *period])
        far = distance >= 3 * scale
        at.append(places[alive[far]])
        period.append(distance[far])
        ahead += 1


def _from_periodic(runs: np.ndarray, windows: Windows, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Periods that stretches of one shorter period propose: distances of their ends, and where two touch, all that fit."""
    scale = 1 << level
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    at, period = [], []
    for ahead in range(1, 5):
        one, two = runs[:-ahead], runs[ahead:]
        one, two = one[same := one[:, 2] == two[:, 2]], two[same]
        at += [one[:, 0], one[:, 1] - one[:, 2]]
        period += [two[:, 0] - one[:, 0], two[:, 1] - one[:, 1]]
        if ahead == 1:
            most = np.minimum.reduce([one[:, 1] - one[:, 0], two[:, 1] - two[:, 0], (two[:, 1] - one[:, 0]) // 2, np.full(len(one), 6 * scale - 1)])
            count = np.where(one[:, 1] >= two[:, 0], np.maximum(0, most - 3 * scale + 1), 0)
            q = 3 * scale + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start = np.maximum(np.repeat(one[:, 0], count), np.repeat(two[:, 0], count) - q)
            fits = windows.levels[level][start] == windows.levels[level][start + q]
            at.append(start[fits])
            period.append(q[fits])
    at, period = np.concatenate(at), np.concatenate(period)
    fits = (period >= 3 * scale) & (period < 6 * scale)
    return at[fits], period[fits]


def find_runs(words: np.ndarray, longest: int, least: int = 12) -> np.ndarray:
    """Rows (start, end, period) of all runs of at least ``least`` words and two periods, by start, then period.

    ``words`` are 64-bit hashes. Several texts of up to ``longest`` words may stand in it, each behind a word of its own.
    """
    found = []
    for period in range(1, min(DIRECT, longest // 2 + 1)):
        breaks = np.flatnonzero(words[period:] != words[:-period])
        starts = np.concatenate([[0], breaks + 1])
        ends = np.append(breaks, len(words) - period) + period
        long = ends - starts >= max(least, 2 * period)
        found.append(np.stack([starts[long], ends[long], np.full(long.sum(), period)], 1))
    runs = _smallest_periods(np.concatenate([np.empty((0, 3), np.int64), *found]))
    if longest < 2 * DIRECT:
        return runs
    windows, level = Windows(words, longest), 2
    while 6 << level <= longest:
        scale = 1 << level
        places = _synchronising(windows.levels[level], scale)
        periodic = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= 2 * scale)]
        at, period = np.empty(0, np.int64), np.empty(0, np.int64)
        if len(periodic):
            inside = np.bincount(periodic[:, 0], minlength=len(words) + 1) - np.bincount(periodic[:, 1] - 2 * scale + 1, minlength=len(words) + 1)
            places = places[np.cumsum(inside)[places] == 0]
            at, period = _from_periodic(periodic, windows, level)
        pairs = _equal_contexts(places, windows.levels[level + 1][places], scale)
        at, period = np.append(at, pairs[0]), np.append(period, pairs[1])
        start, end = windows.extended(at, period)
        long = end - start >= np.maximum(least, 2 * period)
        runs = _smallest_periods(np.concatenate([runs, np.stack([start, end, period], 1)[long]]))
        level += 1
    return runs


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each stretch, with its smallest period, by start, then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the stretches of each text that repeat themselves, and the text without the repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words stand between ASCII white space. A run has at
    least ``least`` words and two periods. Returns one row per row of ``docs``, repeated rows and rows without ``doc_id``
    too: ``doc_id``, ``runs`` (``start``, ``length`` and smallest ``period`` in words, by start, then period) and ``collapsed``: the words
    that no run holds after its first period, joined by one space. Null, empty and blank texts have no runs and
    collapse to an empty text. An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, marks = WordHashes(), 0
        for batch in batches:
            texts = batch.column(1)
            sizes = pa.compute.binary_length(texts).fill_null(0).to_numpy()
            order, at = np.argsort(sizes, kind="stable"), 0  # texts of like length share their scales
            while at < len(order):
                held, words, parts = 0, [], []
                while at + len(words) < len(order) and held < WORDS_AT_ONCE:
                    own = (texts[int(order[at + len(words)])].as_py() or b"").split()
                    marks += 1
                    parts += [mixed(np.array([marks], np.uint64)), np.fromiter(map(known.__getitem__, own), np.uint64, len(own))]
                    words.append(own)
                    held += len(own) + 1
                lengths = np.array([len(w) for w in words])
                begins = np.cumsum(lengths + 1) - lengths
                runs = find_runs(np.concatenate(parts), lengths.max(), least)
                doc = np.searchsorted(begins, runs[:, 0], "right") - 1
                offsets = np.searchsorted(doc, np.arange(len(words) + 1))
                texts_left = []
                for i, own in enumerate(words):
                    if offsets[i] < offsets[i + 1]:
                        drop = np.zeros(len(own) + 1, np.int64)
                        for start, end, period in runs[offsets[i]:offsets[i + 1]] - [begins[i], begins[i], 0]:
                            drop[start + period] += 1
                            drop[end] -= 1
                        own = [own[j] for j in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
                    texts_left.append(b" ".join(own))
                start = runs[:, 0] - begins[doc]
                structs = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                                                     ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(order[at:at + len(words)])),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), structs), pa.array(texts_left, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])
                at += len(words)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")


def run_digests(runs: DataFrame) -> DataFrame:
    """Describe the runs of each text: their number, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs counts the first, then that of the smallest period. A text without runs has nulls there.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    rows = runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("longest.less")
    return rows.select("doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"), F.col("longest.period").alias("period"),
                       F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
