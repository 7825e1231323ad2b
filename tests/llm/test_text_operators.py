"""Packing, mixing, sharding, licences, quality, URLs and tool calls on small rows and the smallest tables."""

import json
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from kappaflow.llm import blocks, license_scan, mixing, packing, quality, sharding, tool_calls, url_filters


def odd_texts():
    rng = random.Random(4)
    return [None, "", "  \n", "A", "É ü x   y", "it's 12 o'clock!!", "<|endoftext|> plain", "<|ENDOFTEXT|> it's, É... don't!? a', b'. 3.5, x\u0301, =\u0338= \u2026, (a)b.", "word " * 9000, "á é", "Same text", "Same text",
            *(" ".join(rng.choices(["One", "two,", "three3", "vier", "çinq"], k=rng.randrange(1, 900))) for _ in range(60))]


def test_pieces_hold_the_tokens_of_whole_texts_and_sequences_have_no_gaps(spark):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want = [(k, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes())) for k, at in enumerate(range(0, len(ids), 4096))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in by_doc[i]) == want
        total += len(ids)
    for held in by_sequence.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(by_sequence) == math.ceil(total / 4096)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_fillings_use_every_piece_once_and_waste_little():
    rng = random.Random(2)
    for top in (100, 60, 30):
        counts = {}
        for _ in range(3000):
            x = rng.randrange(1, top + 1)
            counts[x] = counts.get(x, 0) + 1
        plan, used = packing.fillings(counts, 100), {}
        for times, held in plan:
            assert sum(held) <= 100
            for x in held:
                used[x] = used.get(x, 0) + times
        assert used == counts
        # Pieces of more than half a sequence need one each, whatever else is done.
        least = max(math.ceil(sum(k * n for k, n in counts.items()) / 100), sum(n for k, n in counts.items() if k > 50))
        assert sum(times for times, _ in plan) <= least + 1 + least // 100


def test_completion_finds_what_best_fit_misses():
    assert packing.completion([4, 5, 6], {4: 1, 5: 2, 6: 1}, 10) in ([6, 4], [5, 5])
    assert sorted(packing.completion([3, 5, 7], {3: 3, 5: 1, 7: 1}, 9)) == [3, 3, 3]
    assert packing.completion([], {}, 9) == []


def test_apportionment_equals_block_by_block_dealing():
    rng = random.Random(6)
    for _ in range(100):
        shares = {k: rng.choice([0, 1, 5.5, 30, 400]) * rng.random() for k in range(rng.randrange(1, 9))}
        limits = {k: rng.choice([0, 2, 50, 10 ** 9]) for k in shares}
        seats, held = rng.randrange(0, 200), {k: 0 for k in shares}
        for _ in range(seats):
            open_ = [k for k in shares if held[k] < limits[k] and shares[k] > 0]
            if open_:
                held[max(open_, key=lambda k: (shares[k] / (2 * held[k] + 1), -k))] += 1
        assert mixing.apportioned(shares, seats, limits) == held


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, "", "w " * rng.randrange(400), "x"]), rng.choice(["b", "a", "a", "a", None, "ä", ""]), 3) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    got = {r["doc_id"]: r for r in mixing.mixed_sources(docs).collect()}
    assert len(got) == 900 and got == {r["doc_id"]: r for r in mixing.mixed_sources(docs).collect()}
    sizes, taken = {}, {}
    for i, text, source, _ in rows:
        assert got[i]["size"] == len((text or "").split()) and 0 <= got[i]["taken"] <= 3 * got[i]["size"]
        sizes[source] = sizes.get(source, 0) + got[i]["size"]
        taken[source] = taken.get(source, 0) + got[i]["taken"]
    order = ["", "a", "b", "ä", None]
    want = mixing.targets(sizes, {s: k % 3 + 1 for k, s in enumerate(order)}, 3)
    assert sum(want.values()) == pytest.approx(sum(sizes.values()))
    for i, _, source, _ in rows:
        assert (got[i]["source_size"], got[i]["target"]) == (sizes[source], pytest.approx(want[source]))
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert mixing.mixed_sources(docs.limit(0)).count() == 0
    assert {r["taken"] for r in mixing.mixed_sources(docs.where("text = ''")).collect()} == {0}


def test_mix_takes_small_sources_in_full(spark):
    """Sources of few short texts, the smallest below ten words, beside a large one."""
    sizes = {"a": [500] * 40, "b": [10] * 64, "c": [8] * 30, "d": [3]}
    rows = [(source, n) for source, each in sizes.items() for n in each]
    docs = spark.createDataFrame([(i, "w " * n, source) for i, (source, n) in enumerate(rows)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["taken"] for r in mixing.mixed_sources(docs).collect()}
    assert all(got[i] == 3 * n for i, (source, n) in enumerate(rows) if source != "a")
    assert sum(got.values()) == sum(n for _, n in rows)


def test_excess_is_shared_again_until_nobody_is_above():
    assert mixing.targets({"a": 1, "b": 10, "c": 100}, {"a": 5, "b": 5, "c": 1}, 3) == {"a": 3.0, "b": 30.0, "c": 78.0}


def test_shards_are_even_and_gapless(spark):
    texts = ["t" * (i * 37 % 900) for i in range(20_000)] + [None, "", "ü" * 70_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows, loads, places = sharding.sharded(docs, 7).collect(), [0] * 7, [[] for _ in range(7)]
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        loads[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and max(loads) - min(loads) < 0.01 * sum(loads) / 7
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert sharding.sharded(docs.limit(0), 7).count() == 0


def test_rebalancing_moves_few_bytes_and_keeps_versions(spark, tmp_path):
    slots = spark.range(sharding.SLOTS).selectExpr("cast(id as int) as virtual_slot", "100 + id % 50 as bytes")
    first = sharding.edited_map(slots, 8)
    sharding.store_map(first, str(tmp_path / "map"))
    sharding.store_map(sharding.edited_map(slots, 9, sharding.latest_map(spark, str(tmp_path / "map"))), str(tmp_path / "map"))
    old = {r["virtual_slot"]: r["shard"] for r in first.collect()}
    latest = sharding.latest_map(spark, str(tmp_path / "map")).collect()
    new = {r["virtual_slot"]: r["shard"] for r in latest}
    assert {r["version"] for r in latest} == {2} and len(new) == sharding.SLOTS
    weight = lambda m, k: sum(100 + s % 50 for s in m if m[s] == k)
    assert max(weight(new, k) for k in range(9)) - min(weight(new, k) for k in range(9)) <= 150
    # The new shard needs a ninth of all bytes; hardly more than that may move.
    assert sum(100 + s % 50 for s in old if old[s] != new[s]) <= 1.05 * sum(100 + s % 50 for s in old) / 9


def test_licences(spark):
    notice = license_scan.TEMPLATES["bsd"]
    texts = [None, "", "MIT-License and the mit\nlicense, smith license", "Apache License apache license 2", notice.upper(),
             " ".join(notice.split()[:8]), "x\n\n" + notice.replace("binary", "blob") + "\n\ny", "cc by cc by", "cc byé", "GNU General\n\nPublic License " * 2]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    for r in license_scan.scan_licenses(docs).collect():
        found_words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or ""))
        places = sorted((i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(found_words))
                        if found_words[i:i + len(phrase.split())] == phrase.split())
        assert (r["n_words"], r["n_base"]) == (len(found_words), len(places))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({x for _, x in places}))
        assert ("bsd" in r["labels"].split(",")) == (r["doc_id"] in (4, 6)) and 0 <= r["score"] <= 1
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_template_join_equals_brute_force():
    """A template matches if some stretch of words holds enough of it and all words that similar templates lack."""
    rng, tokens = random.Random(8), [f"w{i}" for i in range(40)]
    templates = {str(k): " ".join(rng.sample(tokens, rng.randrange(1, 12))) for k in range(12)}
    templates |= {f"{k}+": f"{templates[k]} w{i}" for i, k in enumerate("1234")}
    sets = {k: {*t.encode().split()} for k, t in templates.items()}
    counts = {t.encode(): rng.randrange(100) for t in tokens[:30]}
    for threshold in (0.5, 0.8, 1.0):
        index = license_scan.Templates(templates, counts, threshold, in_order=0)
        enough = lambda k, held: len(sets[k] & held) >= threshold * len(sets[k]) - 1e-9
        for _ in range(150):
            words = [t.encode() for t in rng.choices(tokens, k=rng.randrange(1, 60))]
            found = {}
            for k, t in templates.items():
                apart = set().union(*(sets[k] - other for other in sets.values() if other is not sets[k] and enough(k, other)))
                size = int(1.5 * len(t.split()))
                stretches = [(i, {*words[i:i + size]}) for i in range(len(words))]
                found[k] = [(i, len(sets[k] & held) / len(sets[k])) for i, held in stretches if enough(k, held) and apart <= held]
            got = index.matches(words)
            assert got.keys() <= {k for k, places in found.items() if places}
            for k, places in found.items():
                wider = [o for o in sets if o != k and enough(k, sets[o]) and len(sets[o]) > len(sets[k]) and found[o]]
                if places and not wider:
                    assert got[k] == max(share for _, share in places)


def test_each_notice_gets_its_own_license_and_prose_none(spark):
    cc = {label: text for label, text in license_scan.TEMPLATES.items() if label.startswith("cc-")}
    texts = {label: f"Some words before.\n{text}. To view a copy, visit the web site of the licence." for label, text in license_scan.TEMPLATES.items()}
    texts |= {"cc-by,cc-by-sa": texts["cc-by"] + " And now to other things that matter more. " * 5 + texts["cc-by-sa"]}
    prose = ["The following notice is about use and source of this work, with or without the above conditions; forms are met in binary code "
             "and a list must retain that the provided copyright is permitted.",
             "This work of art is creative, and the commons is open to international visitors under a licensed guide. " * 3,
             " ".join(f"{w} {'and so on ' * 5}" for w in cc["cc-by"].split())]
    rows = [*texts.items(), *(("", t) for t in prose)]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    for r in license_scan.scan_licenses(docs).collect():
        assert r["labels"] == rows[r["doc_id"]][0], rows[r["doc_id"]]


def test_quality_ranks_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.score_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    good = [r["score"] for r in rows if r["quality"] == 1]
    bad = [r["score"] for r in rows if r["quality"] == 0]
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.95


def test_quality_of_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd_texts())], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(3, 1), (4, None)], "doc_id long, quality int")
    for marks in (labels, labels.limit(0)):
        rows = quality.score_quality(docs, marks).collect()
        assert len(rows) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in rows)
        assert all(r["predicted"] == int(r["score"] >= 0.7) and r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_trees_separate_and_walk_flat_arrays():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0)).astype(float)
    trees = quality.fit_trees(x[:1500], y[:1500])
    assert ((trees.scores(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def test_url_rules(spark):
    urls = [None, "", "no scheme.net/", "http://a.NET/x?u=://b", "https://Example.net/en/1#top", "http://x.example.com/de/", "http://example.com/de",
            "http://org/fr/?a=1", "http://border/fr/", "ftp://b.org?x=/fr/", "http://a.net", "http://", "http://É.net/ü?" + "q=1&" * 5000]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, blocked int")
    got = {r["page_id"]: r for r in url_filters.judge_urls(pages).collect()}
    assert [got[i]["rule"] for i in range(len(urls))] == [None, None, None, "net/", "example.net/en/", "example.com/de/", None, "org/fr/",
                                                         None, None, None, None, "net/"]
    assert [(got[i]["host"], got[i]["path"]) for i in (0, 2, 3, 9, 11, 12)] == [("", ""), ("", ""), ("a.net", "/x"), ("b.org", ""), ("", ""), ("É.net", "/ü")]
    assert got[3]["verdict"] == "block" and got[4]["verdict"] == "allow" and {r["verdict"] for r in got.values()} == {"allow", "block"}
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_url_trees_learn_from_labels(spark):
    urls = spark.range(800).selectExpr("id as page_id", "concat('http://h', id % 9, '.com/', if(id % 3 = 0, repeat(id, 9), 'page')) as url")
    labels = urls.selectExpr("page_id", "if(page_id % 3 = 0, 1, 0) as blocked")
    got = url_filters.judge_urls(urls, [], labels.where("page_id < 400")).where("page_id >= 400").collect()
    assert np.mean([(r["verdict"] == "block") == (r["page_id"] % 3 == 0) for r in got]) > 0.98
    assert url_filters.judge_urls(urls, [], labels.union(labels)).count() == 800


def test_sample_holds_the_least_hashes(spark):
    rows = spark.range(5000).repartition(7)
    want = [r["id"] for r in rows.selectExpr("id", "xxhash64(id) as h").sort("h").limit(300).collect()]
    assert sorted(r["id"] for r in blocks.hashed_sample(rows, "id", 300).collect()) == sorted(want)
    assert blocks.hashed_sample(rows, "id", 9000).count() == 5000


def test_tool_calls(spark):
    tools = {"add": [("b", "int", True), ("a", "int", False)], "say": [("text", "string", True)]}
    # Invented chat turns.
    rows = [
        (1, 0, "user", "hello", None, None, None, None),
        (1, 1, "assistant", "", "c1", "add", ' {"b": 2,\n"a": 1}', None),
        (1, 1, "assistant", "", "c1", "add", ' {"b": 2,\n"a": 1}', None),
        (1, 4, "tool", "3", "c1", None, None, None),
        (1, 2, "assistant", "", "c2", "say", '{"text": "a \\"b\\" é"}', "c1"),
        (1, 3, "assistant", "", "c3", "say", '{"text": "x", "z": 1}', "c2"),
        (1, 5, "tool", None, "c2", None, None, None),
        (2, 1, "assistant", "", "c1", "add", '{"b": "two"}', "gone"),
        (2, 2, "assistant", "", "c2", "add", '{"a": 1}', "c3"),
        (2, 3, "assistant", "", "c3", "add", '{"b": 1}', "c3"),
        (2, 3, "assistant", "", "c4", "add", "[1]", None),
        (2, 3, "assistant", "", "c5", "fly", None, None),
        (2, 4, "tool", "lost", "c9", None, None, None),
        (2, 7, "assistant", "", "c7", "add", '{"b": 1}', None),
        (2, 6, "tool", "1", "c7", None, None, None),
        (None, 6, "tool", "1", "c7", None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, after string")
    got = {(r["conv_id"], r["call_id"]): r for r in tool_calls.linked_tool_calls(messages, tools).collect()}
    assert {k: (r["level"], r["problem"]) for k, r in got.items()} == {
        (1, "c1"): (0, None), (1, "c2"): (1, None), (1, "c3"): (2, "unknown: z"), (2, "c1"): (0, "type: b"), (2, "c2"): (None, "missing: b"),
        (2, "c3"): (None, "cycle"), (2, "c4"): (0, "not an object"), (2, "c5"): (0, "unknown tool"), (2, "c9"): (None, "no call"), (2, "c7"): (0, "early result")}
    assert got[1, "c1"]["line"] == '{"arguments":{"a":1,"b":2},"id":"c1","name":"add","result":"3"}'
    assert json.loads(got[1, "c2"]["line"]) == {"arguments": {"text": 'a "b" é'}, "id": "c2", "name": "say"}
    assert tool_calls.linked_tool_calls(messages.limit(0), tools).count() == 0


def test_arguments_must_fit_as_they_stand(spark):
    tools = {"t": [("a b", "array<string>", False), ("flag", "boolean", False), ("n", "int", True), ("s", "string", False), ("x", "double", False)]}
    # Invented arguments.
    problems = {
        '{"n": 1}': None, ' {"x": 2, "s": "é \\" {", "n": -5, "flag": false, "a b": ["1"]} ': None, '{"n": 1, "x": 1e3}': None, '{"n": 1, "a b": []}': None,
        '{"n": null}': "type: n", '{"n": "1"}': "type: n", '{"n": 1.5}': "type: n", '{"n": 3000000000}': "type: n", '{"n": 1, "s": 1}': "type: s",
        '{"n": 1, "s": {"k": 1}}': "type: s", '{"n": 1, "s": null}': "type: s", '{"n": 1, "flag": "true"}': "type: flag", '{"n": 1, "a b": [1]}': "type: a b",
        '{"n": 1, "x": "2"}': "type: x", '{"s": "n"}': "missing: n", '{"n": 1, "z": 1}': "unknown: z", "{}": "missing: n",
        **dict.fromkeys(['{"n": 1, "n": 2}', '{"n": 1} x', '{"n": 1}{"n": 1}', '{"n": 1}, {"n": 1}', '{"n": 1,}', "[1]", "1", "null", "", "{'n': 1}", None], "not an object")}
    rows = spark.createDataFrame([("t", a) for a in problems], "tool string, arguments string")
    got = {r["arguments"]: r for r in tool_calls.validated(rows, tools).collect()}
    assert {a: r["problem"] for a, r in got.items()} == problems
    for a, r in got.items():
        assert r["canonical"] is None if r["problem"] else json.loads(r["canonical"]) == json.loads(a)


def test_repeated_tool_calls_and_results_are_returned(spark):
    # Invented chat turns: one identifier in every turn, one turn stored twice.
    calls = [(1, 2 * i, "assistant", "", "call_0", "say", json.dumps({"text": f"ask {i}"}), None) for i in range(4)]
    results = [(1, 2 * i + 1, "tool", f"answer {i}", "call_0", None, None, None) for i in range(4)]
    rows = [*calls, calls[0], calls[2], *results, results[3], (1, 4, "assistant", "", "call_0", "say", '{"text": "other"}', None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, after string")
    got = tool_calls.linked_tool_calls(messages, {"say": [("text", "string", True)]}).collect()
    texts = lambda problem: sorted((r["turn"], r["result_turn"], r["level"], json.loads(r["line"]).get("arguments", {}).get("text"),
                                    json.loads(r["line"]).get("result")) for r in got if r["problem"] == problem)
    assert texts(None) == [(0, 1, 0, "ask 0", "answer 0")]
    assert texts("repeated call") == [(2, None, None, "ask 1", None), (4, None, None, "ask 2", None), (4, None, None, "other", None),
                                      (6, None, None, "ask 3", None)]
    assert sorted((r["result_turn"], json.loads(r["line"])["result"]) for r in got if r["problem"] == "repeated result") == [
        (3, "answer 1"), (5, "answer 2"), (7, "answer 3")]
    assert len(got) == 8


def test_rows_without_id_are_packed_and_keep_other_ids_exact(spark):
    large = 2 ** 60 + 1
    docs = spark.createDataFrame([(large, "a b"), (None, "a b"), (None, None), (3, "c")], "doc_id long, text string")
    rows = packing.pack_documents(docs).collect()
    assert sorted((r["doc_id"] for r in rows), key=str) == [large, 3, None, None]
    assert sorted(r["offset"] for r in rows)[0] == 0 and len({r["sequence_id"] for r in rows}) == 1


def test_pipeline_mix_of_repeated_and_missing_ids(spark):
    """One source is taken once as a whole, whatever its ids."""
    import corpus_pipeline
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d " * 64, "x"), (2, "d " * 64, "x"), (None, "e", "x"), (3, "f " * 640, "x")],
                                 "doc_id long, text string, source string")
    got = corpus_pipeline.mix_sources(spark, docs, "").groupBy("doc_id").count().collect()
    counts = {r["doc_id"]: r["count"] for r in got}
    assert counts[None] == 1 and counts[2] == 2 and counts[3] == 1


def counted_mix(spark, sources):
    """Copies of every document that the mix holds; ``sources`` gives for each source the words of its documents."""
    import corpus_pipeline
    sizes = [(source, n) for source, each in sources.items() for n in each]
    docs = spark.createDataFrame([(i, "w " * n, source) for i, (source, n) in enumerate(sizes)], "doc_id long, text string, source string")
    held = {r["doc_id"]: r["count"] for r in corpus_pipeline.mix_sources(spark, docs, "").groupBy("doc_id").count().collect()}
    return [(source, held.get(i, 0)) for i, (source, _) in enumerate(sizes)]


def test_pipeline_mix_rounds_without_favour(spark):
    """Sources of one document that should come 0.5, 1 and 1.5 times: halves go either way."""
    got = counted_mix(spark, {f"{i:02}": [100] for i in range(90)})
    copies = [[n for source, n in got if int(source) % 3 == k] for k in range(3)]
    assert [set(c) for c in copies] == [{0, 1}, {1}, {1, 2}]
    assert abs(sum(map(sum, copies)) - 90) <= 12


def test_pipeline_keeps_documents_without_usable_labels(spark, tmp_path):
    import corpus_pipeline
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts())], "doc_id long, text string")
    for name, marks in (("none", []), ("alike", [(i, 0) for i in range(len(odd_texts()))]), ("others", [(10 ** 6, 1), (10 ** 6 + 1, 0)])):
        spark.createDataFrame(marks, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.reject_low_quality(spark, docs, f"{tmp_path}/{name}").count() == len(odd_texts())


def test_pipeline_keeps_one_of_repeated_rows(spark):
    import corpus_pipeline
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (3, "c"), (4, "d"), (4, "d"), (None, "e"), (None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_exact_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == [(2, "a b"), (3, "c"), (4, "d"), (None, "e"), (None, "e")]
