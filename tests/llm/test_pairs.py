"""Duplicate operators against brute force on small tables with odd rows."""

import hashlib
import random

import numpy as np
import pytest

from kappaflow.llm import blocks, exact_duplicates, near_duplicates, vector_duplicates


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited_texts(seed=3):
    """Families of edited copies, texts that share a passage, copies, and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage, texts = [word() for _ in range(60)], [None, "", " \n\t", "one two", "One TWO", "one two three", "é ä b c d"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 300]))]
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([*passage, *(word() for _ in range(rng.choice([5, 60])))]) for _ in range(25)]
    texts += texts[3:20] + [" ".join(word() for _ in range(20_000))]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_near_duplicate_keys_are_never_broadcast(spark):
    """A text has 64 keys, so they outgrow the driver long before the texts' own table does."""
    firsts = spark.createDataFrame([(i, [i % 3] * 8, [i % 2] * 8) for i in range(12)], "member long, one array<long>, two array<long>")
    members = near_duplicates.bucket_members(firsts)
    assert "Broadcast" not in members._jdf.queryExecution().executedPlan().toString()
    assert {r["n"] for r in members.collect()} == {2}


@pytest.mark.parametrize("tile", [1024, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", tile)
    monkeypatch.setattr(near_duplicates, "FAMILY_SHINGLES", tile * 1000)
    rows = edited_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_shingles int, digest string")
    sets = {i: shingle_set(t, 4) for i, t in rows}
    want = components(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = near_duplicates.near_duplicates(docs, 4, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert len(got) == len(rows)


def test_near_duplicates_among_repeated_rows(spark):
    rows = edited_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once, twice = (sorted(map(tuple, near_duplicates.near_duplicates(x, 4, 80).collect())) for x in (docs, docs.union(docs)))
    assert twice == sorted(once * 2)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(200).selectExpr("id * 7 % 1400 as a", "(id + 1) * 7 % 1400 as b").where("a <> 700")
    got = {r["id"]: r["root"] for r in blocks.components(edges).collect()}
    assert got == {i * 7: 0 for i in range(200)}


def test_groups_stream_across_batches(spark):
    import pyarrow as pa
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        df = spark.range(40).selectExpr("id % 7 as k", "id % 2 as j")
        got = blocks.in_groups(df, ["k", "j"], lambda t: pa.table({"k": t["k"][:1], "n": [t.num_rows]}), "k long, n long").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 14 and sum(r["n"] for r in got) == 40 and {r["n"] for r in got} == {2, 3}


@pytest.mark.parametrize("tile", [1024, 5])
def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", tile)
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(12):
        base = rng.normal(size=8)
        rows += [((base + rng.normal(size=8) * s).astype(np.float32).tolist(), int(rng.integers(3))) for s in (0, 0, .1, .2, .3, .35)]
    rows += rows[:9] + [(None, 1), ([0.0] * 8, 1), ([float("nan")] * 8, 1), ([None] + [1.0] * 7, 1), ([float("inf")] * 8, 2),
                        ([], 1), (rows[0][0], None), ([1.0, 2.0], 0), ([1e-30] * 8, 0), ([1e30] * 8, 0), ([-0.0, 1.0], 1), ([0.0, 1.0], 1)]
    sound = lambda v: bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    def linked(a, b):
        (u, k), (v, m) = rows[a], rows[b]
        if k is None or k != m or not sound(u) or not sound(v) or len(u) != len(v):
            return False
        u, v = (np.array(x, np.float32).astype(float) / max(map(abs, x)) for x in (u, v))
        return u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93

    ids = range(len(rows))
    want = components(ids, linked)
    vectors = spark.createDataFrame([(i, v, k, 0) for i, (v, k) in enumerate(rows)],
                                    "vec_id long, embedding array<float>, label int, copies int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_duplicates.near_duplicate_vectors(vectors).collect()}
    assert got == {i: (sum(linked(i, j) for j in ids if j != i), want[i], want[i] == i) for i in ids}


def test_quantised_products_never_decide_wrongly():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(300, 16))
    b = a + rng.normal(size=a.shape) * rng.uniform(0.05, 0.6, (300, 1))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    assert (vector_duplicates.linked_pairs(a, b, 0.93) == (np.einsum("id,jd->ij", a, b) >= 0.93)).all()


def exact_rows():
    return [(5, "a"), (9, "a"), (2, "a "), (3, None), (4, ""), (8, "é"), (7, "é"), (1, "long " * 50_000), (11, "long " * 50_000)]


@pytest.mark.parametrize("held", [1 << 25, 300])
def test_exact_duplicates(spark, monkeypatch, held):
    monkeypatch.setattr(exact_duplicates, "HELD_BYTES", held)
    rows = exact_rows()
    docs = spark.createDataFrame([(i, t, 0, "b") for i, t in rows], "doc_id long, text string, key int, bucket string")
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == want
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_directory_splits_only_overfull_buckets():
    top = 1 << exact_duplicates.MAX_DEPTH
    assert exact_duplicates.directory({}).tolist() == [0]
    assert exact_duplicates.directory({0: 6, top // 4: 6, top - 1: 6}, 10).tolist() == [0, top // 4, top // 2]
    # One value that is overfull alone splits as deep as the directory goes, and no other bucket does.
    starts = exact_duplicates.directory({5: 100, top - 1: 1}, 10)
    assert 5 in starts and 6 in starts and len(starts) == exact_duplicates.MAX_DEPTH + 1


def test_texts_of_equal_key_are_told_apart_by_their_bytes():
    import pyarrow as pa
    batch = pa.RecordBatch.from_arrays([pa.array([0] * 3, pa.int32()), pa.array([1] * 3), pa.array([b"x", b"y", b"x"], pa.binary()),
                                        pa.array([4, 5, 6]), pa.array([1, 2, 3])], names=["bucket", "key", "text", "keep_id", "group_size"])
    out = [tuple(r.values()) for b in exact_duplicates._chained(iter([batch])) for r in b.to_pylist()]
    assert [(r[3], r[4]) for r in out] == [(6, 4), (5, 2)]


def test_rows_without_id_stay_alone(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (None, text), (None, text), (None, "other words"), (2, text), (2, text)], "doc_id long, text string")
    exact = [tuple(r)[:4] for r in exact_duplicates.exact_duplicates(docs).collect()]
    assert sorted(exact, key=str) == [(1, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True)] + [(None, None, 1, True)] * 3
    near = [(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(near, key=str) == [(1, 1, True), (2, 1, False), (2, 1, False)] + [(None, None, True)] * 3
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 0), (None, [1.0, 2.0], 0), (None, [1.0, 2.1], 0), (2, [2.0, 4.0], 0)],
                                    "vec_id long, embedding array<float>, label int")
    found = [tuple(r) for r in vector_duplicates.near_duplicate_vectors(vectors).collect()]
    assert sorted(found, key=str) == [(1, 1, 1, True), (2, 1, 1, False)] + [(None, 0, None, True)] * 2
