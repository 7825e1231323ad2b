"""Packing of tokenized documents into training sequences by best-fit bin completion.

How well pieces fit together depends on their lengths alone. So the lengths are
counted, a table with at most one count per possible length; fillings are searched
on these counts, each applied as often as its lengths last; and every piece finds its
sequence from its rank among the pieces of its length. All documents are packed
together, while the search never sees more than ``capacity`` numbers.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kappaflow.llm.blocks import table
from kappaflow.session import stage

#: Nodes that the search of one filling visits beyond its incumbent.
NODES = 5000
RANK_CELLS = 256
KNOWN = 300_000


#: ASCII marks that a tokenizer parts from the letter or digit before them; the apostrophe is no such mark.
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b != 39)


class TokenBytes(dict):
    """Ids of each blank-separated chunk as little-endian 32-bit numbers.

    At ``KNOWN`` chunks (some 60 MB) all become old; those that occur again return, the others go at the next turn.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.old = tokenizer, {}

    def __missing__(self, chunk: bytes) -> bytes:
        value = self.old.get(chunk)
        if value is None:
            word = chunk.rstrip(_MARKS)
            # Letters before a mark are complete; anything else may belong together with it.
            if word and word != chunk and word.decode()[-1].isalpha() and b"<|" not in chunk:
                return self[word] + self[chunk[len(word):]]
            value = array("I", self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids).tobytes()
        if len(self) >= KNOWN:
            self.old = dict(self)
            self.clear()
        self[chunk] = value
        return value

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text. Special tokens are written in lower case; texts that may hold some stay as they are."""
        text = text if b"<|" in text else text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def token_bytes(tokenizer_json: str) -> TokenBytes:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    from tokenizers import Tokenizer
    return TokenBytes(Tokenizer.from_str(tokenizer_json))


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and cut what exceeds ``capacity`` tokens.

    The tokenizer must drop white space and case, so that chunks between blanks can be encoded on their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = token_bytes(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = known.of(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def completion(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """Lengths that fill ``room`` best.

    The incumbent takes the largest length that fits, again and again. Depth-first
    search then tries undominated fillings, larger lengths first: one that leaves room for
    a longer piece than it holds is never finished. It stops at no waste or after ``NODES`` nodes.
    """
    best: list[int] = []
    left, taken = room, {}
    at = bisect_right(lengths, left) - 1
    while at >= 0:
        x = lengths[at]
        use = min(left // x, counts[x])
        best += [x] * use
        left -= use * x
        at = min(at - 1, bisect_right(lengths, left) - 1)
    waste, nodes = left, 0
    if not waste or not lengths:
        return best

    def search(left: int, top: int, held: list[int]) -> bool:
        nonlocal best, waste, nodes
        if left <= top and counts.get(left, 0) > taken.get(left, 0):
            best, waste = [*held, left], 0
            return True
        at = bisect_right(lengths, min(left, top)) - 1
        if at < 0 or left < lengths[0]:
            if left < waste:
                best, waste = held, left
            return False
        while at >= 0 and nodes < NODES:
            x = lengths[at]
            at -= 1
            if taken.get(x, 0) < counts[x]:
                nodes += 1
                if left - x < waste or left - x >= lengths[0]:
                    taken[x] = taken.get(x, 0) + 1
                    done = search(left - x, x, [*held, x])
                    taken[x] -= 1
                    if done:
                        return True
                if 2 * x < left - waste and len(held) > 6:
                    break
        return False

    search(room, room, [])
    return best


def fillings(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences that hold all pieces: how often, and the lengths that each holds, largest first."""
    counts = {k: int(v) for k, v in counts.items() if v > 0}
    lengths, out = sorted(counts), []
    while lengths:
        largest = lengths[-1]
        counts[largest] -= 1
        usable = lengths if counts[largest] else lengths[:-1]
        held = [largest, *completion(usable, counts, capacity - largest)]
        counts[largest] += 1
        need: dict[int, int] = {}
        for x in held:
            need[x] = need.get(x, 0) + 1
        times = min(counts[x] // k for x, k in need.items())
        out.append((times, held))
        for x, k in need.items():
            counts[x] -= times * k
            if not counts[x]:
                del counts[x]
                lengths.pop(bisect_right(lengths, x) - 1)
    return out


def places(plan: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """For each length and run of ranks: first rank, number of sequences, first sequence, place in them."""
    used: dict[int, int] = {}
    rows, first = [], 0
    for times, held in plan:
        at = 0
        for x in held:
            rows.append((x, used.get(x, 0), first, at))
            used[x] = used.get(x, 0) + times
            at += x
        first += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens."""
    cells = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_CELLS)))
    sizes = cells.groupBy("length", "cell").agg(F.count("*").alias("n"))
    before = (F.sum("n").over(Window.partitionBy("length").orderBy("cell")) - F.col("n"))
    ranked = (cells.withColumn("rank", F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "piece")) - 1)
              .join(sizes.select("length", "cell", before.alias("before")), ["length", "cell"])
              .withColumn("rank", F.col("rank") + F.col("before")).drop("cell", "before"))
    plan = places(fillings({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}, capacity))
    # One sorted key for length and rank; a rank stays below 2 ** 48.
    starts = plan["length"].to_numpy(np.int64) * (1 << 48) + plan["rank"].to_numpy(np.int64)
    ranks, sequences, offsets = (plan[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            rank = rows["rank"].to_numpy()
            at = np.searchsorted(starts, rows["length"].to_numpy() * (1 << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                names=[*rows.schema.names[:-1], "sequence_id", "offset"])

    columns = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.select(*pieces.columns, "rank").mapInArrow(run, f"{columns}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the search finds.

    ``docs`` needs ``doc_id`` and ``text``. A null, empty or blank text is its end token alone.
    Only documents longer than a sequence are cut. Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Equal texts are packed each.
    ``tokenizer_path`` defaults to the word-level vocabulary in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return packed(stage(token_pieces(docs, file.read(), end_id, capacity)), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
