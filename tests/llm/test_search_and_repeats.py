"""Ranked search, benchmark texts in documents, and periodic runs against brute force on small rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kappaflow.llm import blocks, contamination, periodic_runs, ranked_search
from kappaflow.llm.words import mixed

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def random_texts(seed, count, longest):
    """Texts of few different words, some with passages in common, and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["the", "Of", "x1", "ÉTÉ", "été", "naïve", "Straße", *(f"w{i}" for i in range(12))]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = words(30)
    texts = [None, "", " .,- ", "the", "THE the, the", "The-of.x1"]
    for _ in range(count):
        cut = rng.randrange(30)
        texts.append(rng.choice([" ", ", ", "\n"]).join(words(rng.randrange(longest)) + rng.choice([[], passage[:cut], passage[cut:], passage]) + words(3)))
    return texts


@pytest.fixture(params=[1 << 23, 400])
def block_chars(request, monkeypatch):
    """Sets of items in one block and in many."""
    whole = blocks.query_blocks
    for module in (contamination, ranked_search):
        monkeypatch.setattr(module, "query_blocks", lambda items: whole(items, request.param))


def tables(spark, docs, items):
    return (spark.createDataFrame([(i, t, "other") for i, t in enumerate(docs)], "doc_id long, text string, item_id string"),
            spark.createDataFrame([(i, t, 7) for i, t in enumerate(items)], "item_id long, text string, doc_id int"))


def test_contamination_equals_brute_force(spark, block_chars, monkeypatch):
    monkeypatch.setattr(contamination, "SHARD_WORDS", 300)
    monkeypatch.setattr(contamination, "PAIRS_AT_ONCE", 50)
    docs, items = random_texts(1, 60, 80), random_texts(2, 12, 12)
    docs += docs[6:9] + [" ".join(docs[-1:] * 40)]
    frames = tables(spark, docs, items)
    got = {r["doc_id"]: r for r in contamination.find_contamination(*frames).collect()}
    windows = {}
    for i, text in enumerate(items):
        w = terms(text)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[at:at + 10]), set()).add(i)
    for d, text in enumerate(docs):
        w, hit, found = terms(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if own := windows.get(tuple(w[at:at + size])):
                    hit |= {*range(at, at + size)}
                    found |= own
        assert (got[d]["n_words"], got[d]["n_hit"]) == (len(w), len(hit))
        assert {m["item_id"] for m in got[d]["matches"]} == {str(i) for i in found}
        for m in got[d]["matches"]:
            sought = f" {' '.join(terms(items[int(m['item_id'])]))} "
            longest = [(n, at) for n in range(1, len(w) + 1) for at in range(len(w) - n + 1) if f" {' '.join(w[at:at + n])} " in sought]
            most = max(n for n, _ in longest)
            assert (m["length"], m["start"]) == (most, min(at for n, at in longest if n == most))
    clean = contamination.without_contamination(*frames)
    assert {r["doc_id"] for r in clean.collect()} == {d for d, r in got.items() if not r["n_hit"]}
    assert clean.columns == ["doc_id", "text", "item_id"]


def test_ranked_search_equals_brute_force(spark, block_chars):
    docs, items = random_texts(3, 90, 60), random_texts(4, 9, 12) + [" ".join(f"w{i}" for i in range(200))]
    docs += docs[6:30]
    counts = [Counter(terms(t)) for t in docs]
    sizes = [sum(c.values()) for c in counts]
    n_docs, n_terms, want = sum(map(bool, sizes)), sum(sizes), {}
    holders = Counter(t for c in counts for t in c)
    for i, text in enumerate(items):
        scores = []
        for d, c in enumerate(counts):
            m = 25 + 75 * sizes[d] * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            scores.append((-score, d))
        for rank, (score, d) in enumerate([x for x in sorted(scores) if x[0] < 0][:10], 1):
            want[str(i), rank] = (d, -score)
    got = ranked_search.ranked_search(*tables(spark, docs, items)).collect()
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in got} == want
    assert len(got) == len(want)


def test_masks_with_low_bounds_are_not_scored():
    rng = np.random.default_rng(5)
    parts = np.where(rng.random((12, 4000)) < 0.3, rng.integers(900, 1000, (12, 4000)), 0)
    weights = 2 ** np.arange(12)
    best = ranked_search.Best(10)
    scored = ranked_search.rank_by_masks(parts, weights, np.arange(4000), best)
    scores = weights @ parts
    assert best.ids.tolist() == np.lexsort((np.arange(4000), -scores))[:10].tolist()
    assert scored < 1000


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two"), (None, "one two")], "item_id long, text string")
    found = contamination.find_contamination(docs, items).collect()
    assert sorted((r["doc_id"] is None, r["n_hit"], len(r["matches"])) for r in found) == [(False, 0, 0), (True, 2, 1), (True, 2, 1)]
    assert [r["doc_id"] for r in ranked_search.ranked_search(docs, items).sort("rank").collect()] == [None, None, 3]
    for find in (contamination.find_contamination, ranked_search.ranked_search):
        assert find(docs.limit(0), items).count() == 0
    assert contamination.find_contamination(docs, items.limit(0)).where("n_hit = 0").count() == 3
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def plain_runs(words, least=12):
    """Runs by comparing the words at every distance."""
    out = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                out.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end) for (start, end), period in out.items())


def repetitive(rng):
    """Few different words, repeated blocks with breaks, blocks of repeated blocks, Fibonacci words."""
    size, kinds = rng.choice([0, 1, 5, 30, 100, 300]), rng.choice([1, 2, 2, 3, 5, 50])
    words = lambda n: [rng.randrange(kinds) for _ in range(n)]
    kind, out = rng.randrange(5), []
    if kind == 0:
        return words(size)
    if kind == 1:
        block, more = words(rng.randrange(1, 6)), words(3)
        while len(out) < size:
            out += block * rng.randrange(1, 30) + more[:rng.randrange(4)]
        return out[:size]
    if kind == 2:
        return ((words(rng.randrange(1, 5)) * rng.randrange(1, 20) + words(rng.randrange(5))) * 20)[:size]
    if kind == 3:
        one, two = [0], [0, 1]
        while len(two) < size:
            one, two = two, two + one
        return two[:size]
    block = words(3) * rng.randrange(5, 30)
    return (block + words(1) + block + words(2) + block)[:size] * 2


def test_runs_equal_brute_force():
    rng, mark = random.Random(1), 1000
    for _ in range(800):
        texts, flat, want = [repetitive(rng) for _ in range(rng.choice([1, 1, 3]))], [], []
        for words in texts:
            mark += 1
            flat.append(mark)
            want += [(start + len(flat), end + len(flat), period) for start, period, end in plain_runs(words)]
            flat += words
        got = periodic_runs.find_runs(mixed(np.array(flat, np.uint64)), max(map(len, texts)))
        assert [tuple(r) for r in got.tolist()] == want


def test_repeats_collapse(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 500)
    rng = random.Random(8)
    texts = [None, "", " \t ", "ha " * 50, " one  two\n" * 6 + "end", "é " * 12, "no repeats in this text", "w " * 30_000]
    texts += [" ".join(map(str, repetitive(rng))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words) if len(words) < 10_000 else [(0, 1, len(words))]
        assert [(r["start"], r["period"], r["start"] + r["length"]) for r in got[i]["runs"]] == want
        dropped = {j for start, period, end in want for j in range(start + period, end)}
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
