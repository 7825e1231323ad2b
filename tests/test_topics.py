"""Topic jobs: counted words, stored stop words, order of the heaviest words."""

import re

from kappaflow.plans.features import papers_with_folds
from kappaflow.plans.topics import fit_topics, run_topics, topic_terms_from

STOPS = ["of", "the", "for", "and", "in"]


def test_heaviest_words_come_from_the_whole_vocabulary(spark, data_root):
    model, vocab, _ = fit_topics(spark, f"{data_root}/sf0.001")
    names = {r["idx"]: r["term"] for r in vocab.collect()}
    weights = model.topicsMatrix().toArray()
    weights = weights / weights.sum(0)
    got = {(r["topic"], r["rank"]): r["term"] for r in topic_terms_from(model, vocab, 10).collect()}
    for topic in range(weights.shape[1]):
        order = sorted(names, key=lambda i: (-weights[i, topic], names[i]))[:10]
        assert [got[topic + 1, rank] for rank in range(1, 11)] == [names[i] for i in order]


def test_a_run_stores_the_stop_words_it_used(spark, data_root, tmp_path):
    report = run_topics(spark, f"{data_root}/sf0.001", str(tmp_path), STOPS)
    assert sorted(r["term"] for r in spark.read.parquet(f"{tmp_path}/stop_words").collect()) == sorted(STOPS)
    stored = spark.read.parquet(f"{tmp_path}/mixtures")
    assert report.groupBy().sum("n").first()[0] == stored.count() > 0
