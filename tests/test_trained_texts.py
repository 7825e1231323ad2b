"""Trained encoders and regressors against plain Python over small made-up models and texts."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kappaflow.functions.text import is_frontmatter_broad
from kappaflow.operators.encoders import TextModel, word_vector_models
from kappaflow.plans import common as C, texts as X
from kappaflow.sources.runs import load_template

# Made-up encoders of two widths; "b" is unknown to the second one.
WORDS = {("e1", "a"): [1.0, 2.0], ("e1", "b"): [3.0, -1.0], ("e1", "straße"): [0.5, 0.5], ("e2", "a"): [1.0, 0.0, 4.0]}
TEXTS = {1: "A b, a unknown", 2: "", 3: None, 4: "Straße b", 5: "zzz"}


def mean_vector(encoder, text):
    vectors = [WORDS[encoder, w] for w in re.findall(r"\w+", (text or "").lower()) if (encoder, w) in WORDS]
    return np.mean(vectors, axis=0) if vectors else None


def frames(spark):
    tokens = spark.createDataFrame([(*k, v) for k, v in WORDS.items()], "encoder string, token string, vec array<float>")
    texts = spark.createDataFrame([(i, "v", t) for i, t in TEXTS.items()], "id bigint, variant string, text string")
    return {name: model for name, (model, _) in word_vector_models(tokens).items()}, texts


def test_every_text_gets_the_mean_of_its_known_words(spark):
    encoders, texts = frames(spark)
    got = {(r.id, r.encoder): r.vec for r in X.encode_texts(texts, encoders).collect()}
    assert len(got) == 2 * len(TEXTS)
    for (i, encoder), vec in got.items():
        want = mean_vector(encoder, TEXTS[i])
        assert vec == (want if want is None else pytest.approx(want))


def letters(log, width=2):
    """A made-up network: a recurrence over letters, so that order, cuts and padding would all show."""
    class Letters:
        def __init__(self):
            with open(f"{log}/{os.getpid()}", "a") as f:
                f.write("x")

        def tokenize(self, text):
            return [ord(c) for c in text]

        def run(self, batch):
            longest = max(map(len, batch))
            assert len(batch) == 1 or len(batch) * longest <= 64
            state = np.zeros((len(batch), width))
            for i in range(longest):
                for row, tokens in zip(state, batch):
                    if i < len(tokens):
                        row[:] = np.sin(row * 3 + tokens[i] + np.arange(width))
            return state

    return Letters


def plain_run(text, limit, width=2):
    state = np.zeros(width)
    for c in text[:limit]:
        state = np.sin(state * 3 + ord(c) + np.arange(width))
    return state


def test_any_encoder_runs_in_batches_and_is_loaded_once_per_worker(spark, tmp_path):
    rng = np.random.default_rng(1)
    texts = [None, "", "é", *("".join(map(chr, rng.integers(97, 123, rng.integers(1, 60)))) for _ in range(200))]
    rows = spark.createDataFrame([(i, "v", t) for i, t in enumerate(texts)], "id bigint, variant string, text string")
    model = TextModel("letters", letters(tmp_path), max_tokens=20, batch_tokens=64)
    for _ in range(2):
        got = {r.id: r.vec for r in X.encode_texts(rows.repartition(16), {"letters": model}).collect()}
        for i, text in enumerate(texts):
            assert got[i] == (pytest.approx(plain_run(text, 20)) if text else None)
    assert {f.read_text() for f in tmp_path.iterdir()} == {"x"}


def test_any_regressor_scores_the_papers_that_it_has_not_seen(spark, tmp_path):
    def regressor(fold, limit):  # seeds differ in how much they read
        return X.Regressor("net", "v", fold, TextModel(f"net {fold} {limit}", letters(tmp_path, 1), limit, 64))
    texts = spark.createDataFrame([(i, v, t) for i, t in TEXTS.items() for v in ("v", "other")], "id bigint, variant string, text string")
    folds = {1: 0, 2: 1, 3: None, 4: None, 5: 1}
    papers = spark.createDataFrame([(i, "public" if f is None else "train", f) for i, f in folds.items()], "id bigint, split string, fold int")
    seeds = [(0, 2), (0, 4), (1, 1), (1, 3)]
    got = {r.id: r.score for r in X.score_with_regressors(papers, texts, [regressor(*s) for s in seeds]).collect()}
    for i, fold in folds.items():
        used = [plain_run(TEXTS[i], limit, 1)[0] for f, limit in seeds if fold in (None, f)] if TEXTS[i] else None
        assert got[i] == (used and pytest.approx(np.mean(used)))


def test_training_papers_are_scored_by_heads_that_held_them_out(spark):
    encoders, texts = frames(spark)
    rng = np.random.default_rng(3)
    heads = [(m, e, "v", f, s, float(rng.normal()), rng.normal(size=d).tolist())
             for m, e, d in (("m1", "e1", 2), ("m2", "e2", 3)) for f in range(2) for s in (7, 8)]
    regressors = spark.createDataFrame(heads + heads[:1], "model string, encoder string, variant string, fold int,"
                                                          "seed int, bias double, weights array<float>")
    papers = {1: ("train", 0), 2: ("train", 1), 3: ("public", None), 4: ("private", None), 5: ("train", 1)}
    rows = spark.createDataFrame([(i, *p) for i, p in papers.items()], "id bigint, split string, fold int")
    got = X.score_papers(rows, texts, encoders, regressors).collect()
    assert len(got) == 2 * len(papers)
    for r in got:
        encoder = "e1" if r.model == "m1" else "e2"
        vec, fold = mean_vector(encoder, TEXTS[r.id]), papers[r.id][1]
        used = [b + np.dot(w, vec) for m, _, _, f, _, b, w in heads if m == r.model and fold in (None, f)] if vec is not None else []
        assert r.score == (pytest.approx(np.mean(used), abs=1e-6) if used else None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_submission_labels_every_line_in_score_order(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = X.text_model_submission(spark, data_dir).collect()
    template = load_template(spark, data_dir).collect()
    assert sorted((r.line_no, r.id) for r in got) == sorted((r.line_no, r.id) for r in template)
    assert all(1 <= r.label <= 5 for r in got)
    papers = C.papers_tv(spark, data_dir)
    front = {r.id for r in papers.where(is_frontmatter_broad(F.col("title"))).select("id").collect()}
    score = {r.id: r.score for r in X.text_blend(X.score_texts(spark, data_dir)).collect()}
    assert all(r.label == 1 for r in got if r.id in front)
    ranked = sorted((score[r.id], r.label) for r in got if r.id not in front and score.get(r.id) is not None)
    assert [label for _, label in ranked] == sorted(label for _, label in ranked)


def test_a_run_stores_scores_cuts_and_a_valid_submission(spark, data_root, tmp_path):
    result = X.run_text_model_submission(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert result["checks"]["passed"]
    tuned = spark.read.parquet(f"{tmp_path}/tuned_qwk")
    assert tuned.where("model = 'blend'").count() == 2
    assert spark.read.parquet(f"{tmp_path}/cuts").count() == 1
