"""Profiling and audit jobs over the paper export and the accepted papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.functions.text import frontmatter_strict, is_frontmatter_broad, normalize_title, strip_ws
from kappaflow.plans import common as C
from kappaflow.plans.sql import CURRENT_PAPERS_CTE, with_ctes
from kappaflow.sources.papers import LABELS, TEST_SPLITS
from kappaflow.sources.tables import PAPERS, read_table


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw split value: rows, columns, repeated ids, label range."""
    raw = read_table(spark, data_dir, "papers")
    return raw.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(PAPERS.fields)).alias("n_columns"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("n_repeated_ids"),
        F.min("label").alias("label_min"), F.max("label").alias("label_max"))


DATASET_SUMMARY_SQL = """
SELECT split, count(*) AS n_rows, 9 AS n_columns, count(*) - count(DISTINCT id) AS n_repeated_ids,
  min(label) AS label_min, max(label) AS label_max
FROM papers GROUP BY split
"""


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage per raw split and column."""
    raw = read_table(spark, data_dir, "papers")
    cols = [f.name for f in PAPERS.fields]
    wide = raw.groupBy("split").agg(F.count(F.lit(1)).alias("__rows"),
                                    *[F.count_if(F.col(c).isNull()).alias(f"__n_{c}") for c in cols])
    long = wide.select("split", "__rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n_{c}").alias("n")) for c in cols])).alias("m"))
    return long.select(
        "split", F.col("m.column_name").alias("column_name"),
        F.col("m.n").cast("bigint").alias("n_missing"),
        F.round(F.lit(100.0) * F.col("m.n") / F.col("__rows"), 2).alias("pct_missing"))


MISSING_SUMMARY_SQL = """
WITH w AS (
  SELECT split, count(*) AS rows_,
    count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE title IS NULL) AS title,
    count(*) FILTER (WHERE venue IS NULL) AS venue, count(*) FILTER (WHERE year IS NULL) AS year,
    count(*) FILTER (WHERE authors IS NULL) AS authors, count(*) FILTER (WHERE doi IS NULL) AS doi,
    count(*) FILTER (WHERE label IS NULL) AS label, count(*) FILTER (WHERE split IS NULL) AS split_,
    count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
  FROM papers GROUP BY split
)
SELECT split, column_name, n_missing,
  CAST(round(CAST(100 * n_missing AS DECIMAL(38, 10)) / rows_, 2) AS DOUBLE) AS pct_missing
FROM (
  SELECT split, rows_, 'id' AS column_name, id AS n_missing FROM w UNION ALL
  SELECT split, rows_, 'title', title FROM w UNION ALL
  SELECT split, rows_, 'venue', venue FROM w UNION ALL
  SELECT split, rows_, 'year', year FROM w UNION ALL
  SELECT split, rows_, 'authors', authors FROM w UNION ALL
  SELECT split, rows_, 'doi', doi FROM w UNION ALL
  SELECT split, rows_, 'label', label FROM w UNION ALL
  SELECT split, rows_, 'split', split_ FROM w UNION ALL
  SELECT split, rows_, 'ingested_at', ingested_at FROM w
)
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and mean label per class for subsets all and tv."""
    papers = C.papers_tv(spark, data_dir).filter(F.col("split") == "train")
    rows = (papers.withColumn("subset", F.lit("all"))
            .unionByName(papers.filter("tv").withColumn("subset", F.lit("tv"))))
    classes = spark.createDataFrame([(s, c) for s in ("all", "tv") for c in LABELS],
                                    "subset string, label int")
    counts = rows.groupBy("subset", "label").agg(F.count(F.lit(1)).alias("n"))
    sizes = rows.groupBy("subset").agg(F.count(F.lit(1)).alias("total"),
                                       F.avg(F.col("label").cast("double")).alias("mean_label"))
    return (classes.join(counts, ["subset", "label"], "left").join(sizes, "subset", "left")
            .select("subset", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    (F.coalesce("n", F.lit(0)) / F.col("total")).alias("share"), "mean_label"))


LABEL_DISTRIBUTION_SQL = with_ctes(CURRENT_PAPERS_CTE) + """
, rows_ AS (SELECT 'all' AS subset, label FROM acc_tv WHERE split = 'train'
            UNION ALL SELECT 'tv', label FROM acc_tv WHERE split = 'train' AND tv)
, classes AS (SELECT s AS subset, l AS label FROM (VALUES ('all'), ('tv')) a(s), range(1, 6) b(l))
, sizes AS (SELECT subset, count(*) AS total, avg(label) AS mean_label FROM rows_ GROUP BY subset)
, counts AS (SELECT subset, label, count(*) AS n FROM rows_ GROUP BY subset, label)
SELECT c.subset, CAST(c.label AS INTEGER) AS label, coalesce(n, 0) AS n,
  coalesce(n, 0) / total AS share, mean_label
FROM classes c LEFT JOIN counts USING (subset, label) LEFT JOIN sizes USING (subset)
"""


def venue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue key: training papers, their mean label, test papers."""
    papers = C.papers_tv(spark, data_dir)
    is_train = F.col("split") == "train"
    return papers.groupBy("venue").agg(
        F.count_if(is_train).cast("bigint").alias("n_train"),
        F.avg(F.when(is_train, F.col("label").cast("double"))).alias("mean_label"),
        F.count_if(F.col("split").isin(*TEST_SPLITS)).cast("bigint").alias("n_test"))


VENUE_SUMMARY_SQL = with_ctes(CURRENT_PAPERS_CTE) + """
SELECT venue, count(*) FILTER (WHERE split = 'train') AS n_train,
  avg(label) FILTER (WHERE split = 'train') AS mean_label,
  count(*) FILTER (WHERE split IN ('public', 'private')) AS n_test
FROM acc GROUP BY venue
"""


def venue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which venue keys occur in training, in test, or in both."""
    papers = C.papers_tv(spark, data_dir)
    agg = papers.groupBy("venue").agg(
        F.max((F.col("split") == "train").cast("int")).cast("boolean").alias("in_train"),
        F.max(F.col("split").isin(*TEST_SPLITS).cast("int")).cast("boolean").alias("in_test"))
    return agg.withColumn("status", F.when(F.col("in_train") & F.col("in_test"), "both")
                          .when(F.col("in_train"), "train_only").otherwise("test_only"))


VENUE_COVERAGE_SQL = with_ctes(CURRENT_PAPERS_CTE) + """
SELECT venue, bool_or(split = 'train') AS in_train, bool_or(split IN ('public', 'private')) AS in_test,
  CASE WHEN bool_or(split = 'train') AND bool_or(split IN ('public', 'private')) THEN 'both'
       WHEN bool_or(split = 'train') THEN 'train_only' ELSE 'test_only' END AS status
FROM acc GROUP BY venue
"""


def leakage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized titles and DOIs present among both training and test papers."""
    papers = C.papers_tv(spark, data_dir)
    vals = papers.select(
        "split", F.explode(F.array(
            F.struct(F.lit("title").alias("kind"), normalize_title(F.col("title")).alias("value")),
            F.struct(F.lit("doi").alias("kind"), F.lower(strip_ws(F.col("doi"))).alias("value")))
        ).alias("kv")).select("split", "kv.kind", "kv.value").filter(F.col("value") != "")
    agg = vals.groupBy("kind", "value").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split").isin(*TEST_SPLITS)).alias("n_test"))
    return agg.filter((F.col("n_train") > 0) & (F.col("n_test") > 0)).select(
        "kind", "value", F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"))


NORM_TITLE_SQL = r"""regexp_replace(regexp_replace(regexp_replace(
    replace(replace(replace(lower(coalesce(title, '')), '&amp;', ' and '), '&apos;', ''''), '&quot;', ' '),
    '[^a-z0-9\s+\-]', ' ', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')"""

LEAKAGE_OVERLAP_SQL = with_ctes(CURRENT_PAPERS_CTE) + f"""
, vals AS (
  SELECT split, 'title' AS kind, {NORM_TITLE_SQL} AS value FROM acc
  UNION ALL SELECT split, 'doi', lower(regexp_replace(doi, '^\\s+|\\s+$', '', 'g')) FROM acc
)
SELECT kind, value, count(*) FILTER (WHERE split = 'train') AS n_train,
  count(*) FILTER (WHERE split IN ('public', 'private')) AS n_test
FROM vals WHERE value <> '' GROUP BY kind, value
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split IN ('public', 'private')) > 0
"""


def frontmatter_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the broad and strict front-matter rules for class 1."""
    train = C.papers_tv(spark, data_dir).filter(F.col("split") == "train")
    flags = train.select(F.col("label"), is_frontmatter_broad(F.col("title")).alias("broad"),
                         (frontmatter_strict(F.col("title")) == 1).alias("strict"))
    agg = flags.agg(
        *[F.count_if(F.col(r)).alias(f"{r}_n") for r in ("broad", "strict")],
        *[F.count_if(F.col(r) & (F.col("label") == 1)).alias(f"{r}_c1") for r in ("broad", "strict")],
        F.count_if(F.col("label") == 1).alias("n_class1"))
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_n").alias("n_flagged"),
                 F.col(f"{r}_c1").alias("n_flagged_class1")) for r in ("broad", "strict")])).alias("r"),
        "n_class1")
    return rows.select(
        "r.rule", F.col("r.n_flagged").cast("bigint").alias("n_flagged"),
        F.col("r.n_flagged_class1").cast("bigint").alias("n_flagged_class1"),
        F.when(F.col("r.n_flagged") > 0, F.col("r.n_flagged_class1") / F.col("r.n_flagged")).alias("precision"),
        F.col("n_class1").cast("bigint").alias("n_class1"))


FRONTMATTER_RULE_CHECK_SQL = with_ctes(CURRENT_PAPERS_CTE) + r"""
, f AS (SELECT label,
  regexp_matches(lower(title), 'proceedings?\s+of\s+the|foreword|preface|\d+(st|nd|rd|th)\s+international\s+(conference|workshop|symposium)|editorial|table\s+of\s+contents') AS broad,
  CASE WHEN contains(lower(title), 'artificial intelligence in medicine') THEN false
       WHEN regexp_matches(lower(title), '\d+(st|nd|rd|th)\s+international\s+(conference|workshop|symposium)') THEN true
       WHEN contains(lower(title), 'proceedings') AND (contains(lower(title), 'workshop') OR contains(lower(title), 'conference')
            OR contains(lower(title), 'symposium') OR contains(lower(title), 'co-located')) THEN true
       WHEN contains(lower(title), 'co-located with') THEN true ELSE false END AS strict
  FROM acc WHERE split = 'train')
, r AS (SELECT 'broad' AS rule, count(*) FILTER (WHERE broad) AS n_flagged,
          count(*) FILTER (WHERE broad AND label = 1) AS n_flagged_class1 FROM f
        UNION ALL SELECT 'strict', count(*) FILTER (WHERE strict), count(*) FILTER (WHERE strict AND label = 1) FROM f)
SELECT rule, n_flagged, n_flagged_class1,
  CASE WHEN n_flagged > 0 THEN n_flagged_class1 / n_flagged END AS precision,
  (SELECT count(*) FROM f WHERE label = 1) AS n_class1
FROM r
"""
