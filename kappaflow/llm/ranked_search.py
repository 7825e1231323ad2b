"""Ranked lexical search: the best documents for each item of a query set.

Every task groups the documents that share a term with an item by the mask of the terms they hold. A mask bounds
the score of all its documents, so masks are evaluated from the highest bound down until no further one can
reach the best documents found so far. Only those leave the task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kappaflow.llm.blocks import query_blocks, table
from kappaflow.llm.words import alphanumeric
from kappaflow.session import stage

WORDS_AT_ONCE = 1 << 20
#: Cells of the table of terms and documents that a task holds at once.
CELLS = 1 << 23
NO_ID = np.iinfo(np.int64).max


def term_frequencies(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document: ``n`` (all its terms) and how often it holds the numbered ones (``terms``, ``counts``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                found, sizes, held = [], [], 0
                while at + len(found) < batch.num_rows and held < WORDS_AT_ONCE:
                    words = alphanumeric(batch.column(1)[at + len(found)].as_py())
                    terms = np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words))
                    found.append(terms[terms >= 0] + len(found) * len(number))
                    sizes.append(len(words))
                    held += len(words) + 1
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                doc, term = np.divmod(keys, max(1, len(number)))
                offsets = pa.array(np.searchsorted(doc, np.arange(len(found) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(found)), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))], names=["doc_id", "n", "terms", "counts"])
                at += len(found)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


class Best:
    """The ``k`` best documents of an item so far: highest score first, equal scores by id."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """A document must reach this score to matter."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = scores >= self.least()
        scores, ids = np.append(self.scores, scores[keep]), np.append(self.ids, ids[keep])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def rank_by_masks(parts: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: Best) -> int:
    """Bring the documents of one table into ``best``; returns how many were scored.

    ``parts`` holds the share of each term (row) in each document (column), 0 where it is absent.
    """
    bits = np.packbits(parts > 0, axis=0).T
    masks, first, group = np.unique(np.ascontiguousarray(bits).view(f"S{bits.shape[1]}").ravel(), return_index=True, return_inverse=True)
    bounds = (weights * parts.max(1)) @ (parts[:, first] > 0)
    order = np.argsort(-bounds, kind="stable")
    docs = np.argsort(group, kind="stable")
    sizes = np.bincount(group, minlength=len(masks))
    starts = np.cumsum(sizes) - sizes
    at, step, scored = 0, 16, 0
    while at < len(order) and bounds[order[at]] >= best.least():
        some = order[at:at + step]
        some = some[bounds[some] >= best.least()]
        chosen = np.concatenate([docs[starts[g]:starts[g] + sizes[g]] for g in some])
        best.add(weights @ parts[:, chosen], ids[chosen])
        at, step, scored = at + step, 2 * step, scored + len(chosen)
    return scored


def _best_documents(frequencies: DataFrame, queries: list[dict[int, int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query: ``query`` (its number), ``doc_id`` and ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [np.array(sorted(q), np.int64) for q in queries]
        factors = [np.array([q[t] for t in sorted(q)], np.int64) * weights[w] for q, w in zip(queries, wanted)]
        best = [Best(k) for _ in queries]
        width = max(64, CELLS // max(map(len, wanted), default=1))
        for batch in (b.slice(at, width) for b in batches for at in range(0, b.num_rows, width)):
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            terms, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            doc = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
            length = 25 + 75 * batch.column(1).to_numpy() * n_docs // n_terms
            share = 1_000_000_000 * counts // (1000 * counts + 8 * length[doc])
            order = np.argsort(terms, kind="stable")
            doc, share, starts = doc[order], share[order], np.searchsorted(terms[order], np.arange(len(weights) + 1))
            for query, factor, top in zip(wanted, factors, best):
                parts = np.zeros((len(query), len(ids)), np.int64)
                for row, t in zip(parts, query):
                    row[doc[starts[t]:starts[t + 1]]] = share[starts[t]:starts[t + 1]]
                if len(query):
                    rank_by_masks(parts, factor, ids, top)
        found = pa.array(np.concatenate([b.ids for b in best]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
             pa.compute.if_else(pa.compute.equal(found, NO_ID), None, found), pa.array(np.concatenate([b.scores for b in best]))],
            names=["query", "doc_id", "score"])

    return frequencies.where("size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Find the ``k`` documents that match each item best.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored. Terms are
    runs of letters, digits and characters above ASCII, with A-Z lower-cased. A term counts for more the fewer
    documents hold it and the more often it stands in a document, with less gain from each repeat and in long
    documents. All sums are whole numbers, so results do not depend on the order of rows.

    Returns ``item_id`` (as text), ``rank`` (from 1), ``doc_id`` and ``score``, above 0 only. Equal scores rank by ``doc_id``, a row
    without one last. Repeated rows of ``docs`` count as documents of their own; repeated rows of ``items`` count
    once, and an ``item_id`` with different texts gets a list for each. Texts without terms, null ones too, match
    nothing. An empty table on either side gives an empty result.
    """
    found = []
    for block in query_blocks(items):
        queries = [Counter(alphanumeric(text)) for _, text in block]
        number = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
        frequencies = stage(term_frequencies(docs, number))
        n_docs, n_terms = frequencies.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        holders = np.zeros(len(number), np.int64)
        for r in frequencies.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        best = _best_documents(frequencies, [{number[t]: n for t, n in q.items()} for q in queries], weights, n_docs, n_terms or 1, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame([(i, x[0]) for i, x in enumerate(block)], "query long, item_id string")
        found.append(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)


def best_documents_of_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best of all ``documents`` for each item of the ``benchmark`` table."""
    best = ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return best.withColumn("item_id", F.col("item_id").cast("long"))
