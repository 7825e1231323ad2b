"""Laws of the jobs that combine many models, on the smallest tables and with few or small models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kappaflow.functions.text import is_frontmatter_broad
from kappaflow.plans import scores, stacking, topics
from kappaflow.plans.features import papers_with_folds
from kappaflow.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def papers(spark, folder):
    return {r["id"]: r for r in papers_with_folds(spark, folder).withColumn("front", is_frontmatter_broad(F.col("title"))).collect()}


def test_tree_features_are_stored_once_for_each_paper(spark, folder, papers, monkeypatch):
    store, stored = stacking.stage, []
    monkeypatch.setattr(stacking, "stage", lambda df: stored.append(store(df)) or stored[-1])
    monkeypatch.setattr(stacking, "title_components", lambda p, k: p.select("id", F.array(F.lit(0.5)).alias("values")))
    monkeypatch.setattr(stacking, "boosted_scores", lambda rows, *how: rows.select("id", "split", F.size("features").alias("score")))
    widths = {r["score"] for r in stacking.boosted_trees_meta(spark, folder).collect()}
    assert [t.count() for t in stored] == [len(papers)]
    assert len(widths) == 1 and widths.pop() > 64 + 32 + 1


def test_rebuilt_submission_keeps_template_and_score_order(spark, folder, papers, monkeypatch):
    parts = stacking.base_model_parts
    monkeypatch.setattr(stacking, "base_model_parts", lambda *a: {k: v for k, v in parts(*a).items() if k in ("te_venue", "frontmatter")})
    monkeypatch.setattr(stacking, "TFIDF_RIDGE_PRESETS", {"words": [("word", 1, 1, 2, 5000)]})
    got = stacking.rebuild_stack_submission(spark, folder).collect()
    template = read_table(spark, folder, "submission_template").orderBy("line_no").collect()
    assert [(r["line_no"], r["id"]) for r in got] == [(r["line_no"], r["id"]) for r in template]
    assert all(1 <= r["label"] <= 5 for r in got)
    assert all(r["label"] == 1 for r in got if r["id"] in papers and papers[r["id"]]["front"])


def test_topics_count_every_paper_and_order_terms(spark, folder):
    model, vocabulary, data = topics.fit_topics(spark, folder)
    report = topics.topic_report_from(spark, topics.topic_mixtures(model, data)).collect()
    assert len(report) == 25 and sum(r["n"] for r in report) == data.count()
    terms = topics.topic_terms_from(model, vocabulary).orderBy("topic", "rank").collect()
    assert [(r["topic"], r["rank"]) for r in terms] == [(t, k) for t in range(1, 6) for k in range(1, 11)]
    for a, b in zip(terms, terms[1:]):
        assert a["topic"] < b["topic"] or (-a["weight"], a["term"]) < (-b["weight"], b["term"])


def test_leaderboard_ranks_models_and_baselines(spark, folder):
    rows = scores.model_leaderboard(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert {"venue_mean", "majority"} < {r["candidate"] for r in rows}
    known = [r["qwk_tv"] for r in rows if r["qwk_tv"] is not None]
    assert known == sorted(known, reverse=True) and rows[len(known):] == [r for r in rows if r["qwk_tv"] is None]
    base = next(r["qwk_tv"] for r in rows if r["candidate"] == "venue_mean")
    assert all(abs(r["gain_tv"] - (r["qwk_tv"] - base)) < 1e-12 for r in rows if r["qwk_tv"] is not None)
