"""Benchmark texts inside training documents, found with suffix arrays of the documents.

Every task lays its documents end to end in shards of bounded size, sorts the suffixes of a shard and
searches them for every suffix of every benchmark item. Places of neighbouring suffixes join to the longest
verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.llm.blocks import query_blocks, table
from kappaflow.llm.words import alphanumeric
from kappaflow.session import stage

SHARD_WORDS = 1 << 20
#: Pairs of a place in a document and one in an item that are worked through at once.
PAIRS_AT_ONCE = 1 << 22


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts`` and hold ``lengths`` numbers."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _prefixes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` words of the suffixes at ``at``, as byte strings that sort like the words."""
    return words[at[:, None] + np.arange(size)].astype(">u4").view(f"S{4 * size}").ravel()


class Items:
    """Suffixes of benchmark items, each once, with the places that they have in the items.

    Of a suffix counts what one window covers: ``window`` words, or the whole item if it is shorter.
    """

    def __init__(self, texts: list[bytes], window: int) -> None:
        words = [alphanumeric(t) for t in texts]
        self.number: dict[bytes, int] = {}
        for w in words:
            for x in w:
                self.number.setdefault(x, len(self.number) + 1)
        lengths = np.array([len(w) for w in words], np.int64)
        flat = np.array([self.number[x] for w in words for x in w] + [0] * window, np.uint32)
        sizes, self.window = np.minimum(lengths, window), window
        windows = np.where(lengths > 0, lengths - sizes + 1, 0)
        at = spread(np.cumsum(lengths) - lengths, windows)
        item, offset = np.repeat(np.arange(len(words)), windows), spread(np.zeros_like(windows), windows)
        outside = np.arange(window) >= sizes[item][:, None]
        low = np.where(outside, 0, flat[at[:, None] + np.arange(window)]).astype(">u4").view(f"S{4 * window}").ravel()
        self.low, first, same = np.unique(low, return_index=True, return_inverse=True)
        self.high = np.where(outside, 0xFFFFFFFF, flat[at[:, None] + np.arange(window)]).astype(">u4").view(f"S{4 * window}").ravel()[first]
        self.size, self.shortest = sizes[item][first], sizes[sizes > 0].min(initial=window)
        order = np.argsort(same, kind="stable")
        self.item, self.offset = item[order], offset[order]
        self.uses = np.bincount(same, minlength=len(self.low))
        self.first_use = np.cumsum(self.uses) - self.uses

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``words`` the suffixes stand: positions and numbers of suffixes.

        Unknown words and ends of documents are 0. A suffix that reaches one sooner than the shortest item
        ends can match nothing and is left out of the array.
        """
        ends = np.flatnonzero(words == 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        long = ends - starts >= self.shortest
        at = spread(starts[long], ends[long] - starts[long] - self.shortest + 1)
        suffixes = _prefixes(np.concatenate([words, np.zeros(self.window, np.uint32)]), at, self.window)
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.low)
        found = np.searchsorted(suffixes, self.high, "right") - low
        return at[order[spread(low, found)]], np.repeat(np.arange(len(low)), found)

    def longest(self, places: np.ndarray, suffixes: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Rows (document, item, start, length): the longest match of every item in every document, the first of equals."""
        uses = self.uses[suffixes]
        use = spread(self.first_use[suffixes], uses)
        place, doc, size = np.repeat(places, uses), np.repeat(doc, uses), np.repeat(self.size[suffixes], uses)
        item, shift = self.item[use], place - self.offset[use]
        order = np.lexsort((place, shift, item))
        place, doc, size, item, shift = (x[order] for x in (place, doc, size, item, shift))
        new = np.ones(len(place), bool)
        new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(place))) + size[first] - 1
        doc, item, place = doc[first], item[first], place[first]
        order = np.lexsort((place, -length, item, doc))
        doc, item, place, length = (x[order] for x in (doc, item, place, length))
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
        return np.stack([doc, item, place, length])[:, new]


def _lists(doc: np.ndarray, docs: int, **fields: pa.Array) -> pa.ListArray:
    """Structs of ``fields`` as one list for each document; ``doc`` is sorted."""
    offsets = np.searchsorted(doc, np.arange(docs + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def _searched(docs: DataFrame, block: list[tuple[str, bytes]], window: int) -> DataFrame:
    """Spans hit and matches of the items of one block in every row of ``docs``."""
    ids, texts = [x[0] for x in block], [x[1] for x in block]

    def search(shard: list[np.ndarray], items: Items, names: pa.Array) -> list[pa.Array]:
        sizes = np.array([len(x) for x in shard])
        begins = np.cumsum(sizes) - sizes
        words = np.concatenate(shard)
        places, suffixes = items.places(words)
        order = np.argsort(places, kind="stable")
        places, suffixes = places[order], suffixes[order]
        cover = np.bincount(places, minlength=len(words) + 1) - np.bincount(places + items.size[suffixes], minlength=len(words) + 1)
        turns = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))
        starts, ends = turns[::2], turns[1::2]
        span_doc = np.searchsorted(begins, starts, "right") - 1

        doc = np.searchsorted(begins, places, "right") - 1
        pairs = np.cumsum(items.uses[suffixes])
        found, at = [np.empty((4, 0), np.int64)], 0
        while at < len(places):  # whole documents, about PAIRS_AT_ONCE pairs
            last = np.searchsorted(pairs, PAIRS_AT_ONCE + (pairs[at - 1] if at else 0))
            end = np.searchsorted(doc, doc[min(last, len(doc) - 1)], "right")
            found.append(items.longest(places[at:end], suffixes[at:end], doc[at:end]))
            at = end
        match_doc, item, start, length = np.concatenate(found, 1)
        return [pa.array(sizes - 1),
                _lists(span_doc, len(shard), start=pa.array(starts - begins[span_doc]), length=pa.array(ends - starts)),
                _lists(match_doc, len(shard), item_id=names.take(pa.array(item)), start=pa.array(start - begins[match_doc]),
                       length=pa.array(length))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, names = Items(texts, window), pa.array(ids, pa.string())
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                shard, held = [], 0
                while at + len(shard) < batch.num_rows and held < SHARD_WORDS:
                    words = alphanumeric(batch.column(2)[at + len(shard)].as_py())
                    words = np.fromiter(map(items.number.get, words, repeat(0)), np.uint32, len(words))
                    shard.append(np.append(words, np.uint32(0)))
                    held += len(words) + 1
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(at, len(shard)) for i in (0, 1)), *search(shard, items, names)],
                                                 names=["row", "doc_id", "n_words", "spans", "matches"])
                at += len(shard)

    return docs.mapInArrow(run, "row long, doc_id long, n_words long, spans array<struct<start long, length long>>, "
                                "matches array<struct<item_id string, start long, length long>>")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Find the benchmark texts that stand word by word in documents.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored. Words are
    letters, digits and characters above ASCII, with A-Z lower-cased. ``window`` words in a row count as a match,
    of a shorter item all its words; items without words match nothing.

    Returns one row per row of ``docs``, repeated rows and rows without ``doc_id`` too: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside matches) and ``matches``: for every item found its ``item_id`` as text, where its longest match starts and
    how many words it has (the first of equals). An item without ``item_id`` is found too, with null. Null texts
    have no words. Without items no document has matches; an empty ``docs`` gives an empty result.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    blocks = query_blocks(items)
    block, more = next(blocks, []), next(blocks, None)
    if more is None:
        found = _searched(texts, block, window)
    else:
        texts = stage(texts)  # rows of different blocks meet by number, so the numbers must stay
        parts = [stage(_searched(texts, x, window)) for x in chain([block, more], blocks)]
        lists = (F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "matches"))
        found = (reduce(DataFrame.union, parts).groupBy("row")
                 .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *lists))
    # Spans of different blocks may overlap.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(F.greatest(a.end, x.start + x.length).alias("end"),
                              (a.n + F.greatest(F.lit(0), x.start + x.length - F.greatest(a.end, x.start))).alias("n")), lambda a: a.n)
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "matches")


def without_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark text. Rows without ``doc_id`` cannot be told apart and stay."""
    hit = find_contamination(docs, items, window).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the whole ``documents`` table, as counts and a digest."""
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.array_compact("matches.item_id")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
