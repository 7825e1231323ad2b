"""Batched inference with trained text models: any encoder or scorer that a Python worker can load.

A worker loads a model once and keeps it between tasks. Texts are cut at the model's token limit and
run in batches of like length, so that a long text doesn't pad all others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LoadedModel(Protocol):
    """What a worker runs."""

    def tokenize(self, text: str) -> list[int]:
        """Numbers of the text's tokens."""

    def run(self, batch: list[list[int]]) -> np.ndarray:
        """One row of numbers for each text of the batch, none of which is empty."""


@dataclass(frozen=True)
class TextModel:
    """A trained model and how to get it.

    ``name`` must differ between versions, as workers keep a loaded model under it. ``load`` runs on
    workers; it may read a model file from a path that they all see. ``max_tokens`` cuts longer
    texts (None: never). A batch holds at most ``batch_tokens`` tokens, padding included, or one text.
    """

    name: str
    load: Callable[[], LoadedModel]
    max_tokens: int | None = None
    batch_tokens: int = 1 << 14


_loaded: dict[str, LoadedModel] = {}


def loaded(model: TextModel) -> LoadedModel:
    """The model, from this worker's memory if it ran there last. A worker holds one model at a time."""
    if model.name not in _loaded:
        _loaded.clear()
        _loaded[model.name] = model.load()
    return _loaded[model.name]


def run_in_batches(model: TextModel, texts: list[str | None]) -> list[np.ndarray | None]:
    """The model's row for every text; a text without tokens has none."""
    worker = loaded(model)
    tokens = [worker.tokenize(t or "")[:model.max_tokens] for t in texts]
    out: list[np.ndarray | None] = [None] * len(texts)
    batch: list[int] = []

    def flush() -> None:
        for i, row in zip(batch, worker.run([tokens[i] for i in batch]), strict=True):
            out[i] = row
        batch.clear()

    for i in sorted((i for i, t in enumerate(tokens) if t), key=lambda i: len(tokens[i])):
        if batch and (len(batch) + 1) * len(tokens[i]) > model.batch_tokens:
            flush()
        batch.append(i)
    if batch:
        flush()
    return out


def apply_model(texts: DataFrame, model: TextModel, text: str = "text", out: str = "vec") -> DataFrame:
    """Replace the column ``text`` by ``out``: the numbers that the model returns for it (null without tokens)."""
    kept = [c for c in texts.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = run_in_batches(model, batch.column(len(kept)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(rows, pa.list_(pa.float64()))], names=[*kept, out])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*kept).schema)
    return texts.select(*kept, F.col(text)).mapInArrow(run, f"{schema}, `{out}` array<double>")


class WordVectors:
    """An encoder that knows one vector per lower-case word; a text gets the mean of its known words, which match ``pattern``."""

    def __init__(self, words: list[str], vectors: np.ndarray, pattern: str) -> None:
        self.number, self.vectors, self.pattern = {w: i for i, w in enumerate(words)}, vectors, pattern

    def tokenize(self, text: str) -> list[int]:
        return [self.number[w] for w in re.findall(self.pattern, text.lower()) if w in self.number]

    def run(self, batch: list[list[int]]) -> np.ndarray:
        sizes = np.array([len(b) for b in batch])
        sums = np.add.reduceat(self.vectors[np.concatenate(batch)], np.cumsum(sizes) - sizes)
        return sums / sizes[:, None]


#: A word table travels to every worker whole, as any trained encoder does. Larger ones belong into a model file.
MAX_WORD_NUMBERS = 1 << 28


def word_vector_models(tokens: DataFrame, pattern: str = r"[^\W_]+") -> dict[str, tuple[TextModel, int]]:
    """The encoders of a table (encoder, token, vec), each with the width of its vectors."""
    spark, models = tokens.sparkSession, {}
    sizes = tokens.groupBy("encoder").agg(F.count("*").alias("n"), F.max(F.size("vec")).alias("width")).collect()
    for r in sizes:
        if r["n"] * r["width"] > MAX_WORD_NUMBERS:
            raise ValueError(f"encoder {r['encoder']} has {r['n']} word vectors; load it from a model file instead")
        rows = tokens.where(F.col("encoder") == r["encoder"]).select("token", "vec").sort("token").toArrow()
        vectors = rows["vec"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, r["width"]).astype(float)
        held = spark.sparkContext.broadcast((rows["token"].to_pylist(), vectors))
        name = f"word vectors {r['encoder']} {spark.sparkContext.applicationId} {held._jbroadcast.id()}"
        models[r["encoder"]] = TextModel(name, lambda held=held: WordVectors(*held.value, pattern)), r["width"]
    return models
