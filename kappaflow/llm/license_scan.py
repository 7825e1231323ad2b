"""Licence notices in texts: fixed phrases, and an exact set-similarity join with notice templates."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.llm.blocks import table
from kappaflow.llm.words import alphanumeric

#: Phrases that name a licence, as words.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices by which common licences are granted.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
           "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
           "list of conditions and the following disclaimer",
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
              "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
           "any later version",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}


def phrase_places(all_words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Word positions at which a phrase starts, with its label."""
    joined = b" " + b" ".join(all_words) + b" "
    found = []
    for phrase, label in phrases.items():
        sought = b" " + phrase.encode() + b" "
        at = joined.find(sought)
        while at >= 0:
            found.append((joined.count(b" ", 0, at), label))
            at = joined.find(sought, at + 1)
    return found


class Templates:
    """Templates as token sets in global order, rarest first, with an index on their prefixes.

    A text block is any stretch of up to ``spread`` times as many words as the template has. It matches if it holds at least ``need`` of the
    template's n different tokens, so one of its n - need + 1 rarest, and all tokens that set the template
    apart from the others that such a block could come from. Sets know no order, so ``in_order`` of the template's pairs of
    neighbouring words must stand together in the block too, which prose about licences doesn't do.
    """

    def __init__(self, texts: dict[str, str], counts: dict[bytes, int], threshold: float, spread: float = 1.5,
                 in_order: float = 0.5) -> None:
        tokens = {label: alphanumeric(text.encode()) for label, text in texts.items()}
        self.sets = {label: {*t} for label, t in tokens.items()}
        self.need = {label: math.ceil(threshold * len(s) - 1e-9) for label, s in self.sets.items()}
        self.length = {label: int(spread * len(t)) for label, t in tokens.items()}
        self.pairs = {label: {*zip(t, t[1:])} for label, t in tokens.items()}
        self.in_order = in_order
        like = {a: [b for b in texts if b != a and len(self.sets[a] & self.sets[b]) >= self.need[a]] for a in texts}
        self.own = {a: set().union(*(self.sets[a] - self.sets[b] for b in like[a])) for a in texts}
        #: Templates that say more: where one of them matches, the shorter one is only a part of it.
        self.wider = {a: [b for b in like[a] if len(self.sets[b]) > len(self.sets[a])] for a in texts}
        rank = {w: i for i, w in enumerate(sorted(set().union(*self.sets.values()), key=lambda w: (counts.get(w, 0), w)))}
        self.prefix: dict[bytes, list[str]] = {}
        for label, s in self.sets.items():
            for w in sorted(s, key=rank.__getitem__)[:len(s) - self.need[label] + 1]:
                self.prefix.setdefault(w, []).append(label)

    def blocks(self, label: str, words: list[bytes]) -> list[tuple[int, int, float]]:
        """First and last word and containment of the matching blocks, one for each last word that adds to a match."""
        tokens, own, need, pairs = self.sets[label], self.own[label], self.need[label], self.pairs[label]
        places = [i for i, w in enumerate(words) if w in tokens]
        held: Counter[bytes] = Counter()
        found, left = [], 0
        for i in places:
            held[words[i]] += 1
            while i - places[left] >= self.length[label] or held[words[places[left]]] > 1:
                w = words[places[left]]
                held[w] -= 1
                if not held[w]:
                    del held[w]
                left += 1
            if (len(held) >= need and own <= held.keys()
                    and len(pairs.intersection(zip(words[places[left]:i], words[places[left] + 1:i + 1]))) >= self.in_order * len(pairs)):
                found.append((places[left], i, len(held) / len(tokens)))
        return found

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Containment of every template that the text holds, but for those that only stand inside a wider one."""
        labels = {label for w in self.prefix.keys() & set(words) for label in self.prefix[w]}
        found = {label: blocks for label in labels if (blocks := self.blocks(label, words))}
        out = {}
        for label, blocks in found.items():
            wider = [b for other in self.wider[label] for b in found.get(other, ())]
            alone = [share for first, last, share in blocks if not any(first <= end and start <= last for start, end, _ in wider)]
            if alone:
                out[label] = max(alone)
        return out


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None,
                  threshold: float = 0.8) -> DataFrame:
    """Label texts with the licences that they name or whose notices they hold.

    ``docs`` needs ``doc_id`` and ``text``; null counts as empty. ``phrases`` and ``templates`` are short
    lists given by the caller. A text matches a template if at least ``threshold`` of its different words, and all those
    that no similar template has, stand close together, half of its pairs of neighbours side by side. Of a licence and one that adds to it, such as CC BY and
    CC BY-SA, a notice gets the one that it grants.

    Returns one row per row of ``docs``, repeated ones too: ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start; else null), ``base_labels``, ``labels``
    (templates' too; sorted, comma-joined, empty if none) and ``score``: 1 with a phrase, else the largest share of a
    matching template, else 0. An empty table gives an empty result.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    sought = set().union(*(alphanumeric(t.encode()) for t in templates.values()))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(sought.intersection(alphanumeric(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    totals = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    index = Templates(templates, {bytes(r["word"]): r["n"] for r in totals.collect()}, threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1):
                found_words = alphanumeric(text.as_py())
                found = phrase_places(found_words, phrases)
                shares = {} if index.prefix.keys().isdisjoint(found_words) else index.matches(found_words)
                starts, base = [x[0] for x in found], {x[1] for x in found}
                out.append((len(found_words), len(found), min(starts, default=None), max(starts, default=None),
                            ",".join(sorted(base)), ",".join(sorted(base | shares.keys())),
                            1.0 if found else max(shares.values(), default=0.0)))
            kinds = (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(),)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in out], t) for i, t in enumerate(kinds))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return texts.mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of the whole ``documents`` table."""
    return scan_licenses(table(spark, data_dir, "documents"))
