"""Small cases with known answers for the column rules and core operators."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kappaflow.functions import text as tx
from kappaflow.operators.calibration import counts_target, cut_label, rank_calibrate, round_clip
from kappaflow.operators.ranking import exact_quantiles, percentile_rank


def col_values(df, name, order="i"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_parse_year(spark):
    df = spark.createDataFrame([(0, "2019"), (1, "2019.0"), (2, "x"), (3, None), (4, " 2021 "), (5, "20l9")],
                               "i int, y string")
    out = df.select("i", F.coalesce(tx.parse_year(F.col("y")), F.lit(2020)).alias("v"))
    assert col_values(out, "v") == [2019, 2019, 2020, 2020, 2021, 2020]


def test_normalize_title(spark):
    df = spark.createDataFrame([(0, "Logic &amp; C++: Don&apos;t  Co-Op é"), (1, None), (2, "  A\tB  ")],
                               "i int, t string")
    out = df.select("i", tx.normalize_title(F.col("t")).alias("v"))
    assert col_values(out, "v") == ["logic and c++ don t co-op", "", "a b"]
    twice = out.select("i", tx.normalize_title(F.col("v")).alias("v"))
    assert col_values(twice, "v") == col_values(out, "v")


def test_titleabs_needs_more_than_20_characters(spark):
    df = spark.createDataFrame([(0, "T", "a" * 20), (1, "T", "a" * 21)], "i int, t string, a string")
    out = df.select("i", tx.compose_text("titleabs", F.col("t"), F.col("a"), F.lit("v"), F.lit("")).alias("v"))
    assert col_values(out, "v") == ["T", "T. " + "a" * 21]


def test_titabs_keeps_period_and_trims(spark):
    df = spark.createDataFrame([(0, " T", "")], "i int, t string, a string")
    out = df.select(tx.compose_text("titabs", F.col("t"), F.col("a"), F.lit("v"), F.lit("")).alias("v"))
    assert out.first()["v"] == "T."


def test_frontmatter_rules(spark):
    titles = ["Preface", "Workshop proceedings",
              "3rd International Conference on Artificial Intelligence in Medicine", None,
              "Proceedings of the Workshop", "Co-located with X"]
    df = spark.createDataFrame(list(enumerate(titles)), "i int, t string")
    out = df.select("i", tx.is_frontmatter_broad(F.col("t")).alias("b"), tx.frontmatter_strict(F.col("t")).alias("s"))
    assert col_values(out, "b") == [True, False, True, False, True, False]
    assert col_values(out, "s") == [0, 1, 0, 0, 1, 1]


def test_author_count(spark):
    df = spark.createDataFrame([(0, ""), (1, "A"), (2, "A, B"), (3, None)], "i int, a string")
    assert col_values(df.select("i", tx.author_count(F.col("a")).alias("v")), "v") == [0, 1, 2, 0]


def test_word_tokens_keep_unicode_letters(spark):
    df = spark.createDataFrame([("Élan x co-op a_b 42 über",)], "t string")
    grams = df.select(F.explode(tx.word_ngram_array(F.col("t"), 1, 1)).alias("g")).select("g.term")
    assert [r["term"] for r in grams.collect()] == ["élan", "co", "op", "a_b", "42", "über"]


def test_word_ngrams_short_titles(spark):
    df = spark.createDataFrame([(0, "a"), (1, "ab"), (2, "ab cd")], "i int, t string")
    out = df.select("i", F.size(tx.word_ngram_array(F.col("t"), 1, 3)).alias("n"))
    assert col_values(out, "n") == [0, 1, 3]


def test_char_ngrams(spark):
    df = spark.createDataFrame([("a set",)], "t string")
    grams = [r["g"] for r in df.select(F.explode(tx.char_ngram_array(F.col("t"), 3, 6)).alias("g")).collect()]
    assert sorted(grams) == sorted([" a ", " se", "set", "et ", " set", "set ", " set "])


def test_percentile_rank_ties(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 2.0), (3, 3.0)], "i int, s double")
    out = percentile_rank(df, [], "s", buckets=2)
    assert col_values(out, "pct") == [0.25, 0.625, 0.625, 1.0]


def test_exact_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "s double")
    out = exact_quantiles(df, [], "s", [0.3, 0.85], buckets=3)
    assert [round(v, 9) for v in col_values(out, "value", "q")] == [1.9, 6.2]


def test_cut_label_tie_rules(spark):
    df = spark.createDataFrame([(1.5,)], "s double")
    row = df.select(cut_label(F.col("s"), [4.5, 1.5, 2.5, 3.5]).alias("lo"),
                    cut_label(F.col("s"), [1.5, 2.5, 3.5, 4.5], inclusive=True).alias("hi")).first()
    assert (row["lo"], row["hi"]) == (1, 2)


def test_round_clip(spark):
    df = spark.createDataFrame([(0, 0.2), (1, 2.5), (2, 3.5), (3, 7.0)], "i int, s double")
    assert col_values(df.select("i", round_clip(F.col("s")).alias("v")), "v") == [1, 2, 4, 5]


def test_rank_calibration_exact_counts(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 11)], "i int, s double")
    target = counts_target(spark.createDataFrame([(c, 1) for c in range(1, 6)], "label int, n bigint"))
    out = rank_calibrate(df, [], "s", target, buckets=3)
    assert col_values(out, "label") == [1, 2, 2, 3, 3, 4, 4, 5, 5, 5]


def test_rank_calibration_laws(spark):
    # Made-up scores with heavy ties.
    data = [(i, float((i * 7) % 13)) for i in range(200)]
    df = spark.createDataFrame(data, "i int, s double")
    target = counts_target(spark.createDataFrame([(1, 40), (2, 30), (3, 20), (4, 7), (5, 3)],
                                                 "label int, n bigint"))
    rows = rank_calibrate(df, [], "s", target, buckets=4).select("s", "label").collect()
    by_score = {}
    for r in rows:
        by_score.setdefault(r["s"], set()).add(r["label"])
    assert all(len(v) == 1 for v in by_score.values())
    ordered = [next(iter(by_score[s])) for s in sorted(by_score)]
    assert ordered == sorted(ordered)


def test_compare_keyed(spark):
    from kappaflow.operators.validation import compare_keyed
    saved = spark.createDataFrame([(1, 1, None), (2, 2, 0.5), (3, 3, 1.0)], "id int, label int, s double")
    fresh = spark.createDataFrame([(1, 1, None), (2, 3, 0.5), (4, 1, 1.0)], "id int, label int, s double")
    r = compare_keyed(saved, fresh, ["id"], ["label", "s"]).first()
    assert (r["n_saved"], r["n_fresh"], r["only_saved"], r["only_fresh"]) == (3, 3, 1, 1)
    assert (r["diff_label"], r["diff_s"], r["passed"]) == (1, 0, False)
    same = compare_keyed(saved, saved, ["id"], ["label", "s"]).first()
    assert same["passed"]


def test_quantiles_rank_only_values_near_the_wanted_positions(spark, monkeypatch):
    from kappaflow.operators import ranking
    ranked = []
    rank = ranking.distinct_ranks
    monkeypatch.setattr(ranking, "distinct_ranks", lambda df, *rest: ranked.append(df.count()) or rank(df, *rest))
    values = np.random.default_rng(2).normal(size=4000)
    df = spark.createDataFrame([("ab"[i % 2], float(v)) for i, v in enumerate(values)], "g string, s double")
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["g"], "s", [0.0, 0.3, 0.85]).collect()}
    assert got == pytest.approx({(g, q): np.quantile(values[i::2], q) for i, g in enumerate("ab") for q in (0.0, 0.3, 0.85)}, abs=1e-12)
    assert sum(ranked) < 200


def test_character_terms_are_counted_within_their_row(spark):
    from kappaflow.plans.features import char_ngram_counts
    papers = spark.createDataFrame([(1, "Set set"), (2, " "), (3, None)], "id bigint, title string")
    terms = char_ngram_counts(papers.repartition(3))
    assert {(r["id"], r["term"]): r["tf"] for r in terms.collect()} == {
        (1, t): 2 for t in (" se", "set", "et ", " set", "set ", " set ")}
    assert "hashpartitioning" not in terms._jdf.queryExecution().toString()
