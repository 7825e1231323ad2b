"""Research trends in the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kappaflow.plans.features import word_ngram_counts
from kappaflow.plans.sql import CURRENT_PAPERS_CTE, RUN_LABELS_CTE, WORD_GRAMS_CTE, with_ctes
from kappaflow.session import stage
from kappaflow.sources.papers import accepted_papers
from kappaflow.sources.runs import load_run_labels


def term_trends(papers: DataFrame) -> DataFrame:
    """(term, year, n_papers, share, change, mean_label) of title terms that at least two papers use.

    ``papers``: id, title, year, label. ``change`` compares the share with that of the year before, and is null if no
    paper is from that year.
    """
    years = papers.groupBy("year").agg(F.count(F.lit(1)).alias("papers"))
    # One row per year.
    years = years.join(years.select((F.col("year") + 1).alias("year"), F.lit(True).alias("follows")), "year", "left")
    terms = word_ngram_counts(papers).select("id", "term").join(papers.select("id", "year", "label"), "id")
    used = terms.groupBy("term", "year").agg(F.count(F.lit(1)).alias("n_papers"), F.avg("label").alias("mean_label"))
    of_term = Window.partitionBy("term")
    before = F.lag(F.struct("year", "share")).over(of_term.orderBy("year"))
    return (used.withColumn("in_all", F.sum("n_papers").over(of_term)).where("in_all >= 2").join(years, "year")
            .withColumn("share", F.col("n_papers") / F.col("papers")).withColumn("before", before)
            .select("term", "year", "n_papers", "share",
                    F.when(F.col("follows"), F.col("share") - F.when(F.col("before.year") == F.col("year") - 1, F.col("before.share")).otherwise(0.0)).alias("change"),
                    "mean_label"))


def relevance_trends(spark: SparkSession, data_dir: str, run: str = "meanft_v2") -> DataFrame:
    """How often each title term is used per year, and how relevant the papers using it are.

    Training papers count with their own label, test papers with the one that ``run`` gave them.
    """
    given = load_run_labels(spark, data_dir).where(F.col("run") == run).select("id", F.col("label").alias("given"))
    label = F.when(F.col("split") == "train", F.col("label")).otherwise(F.col("given"))
    papers = accepted_papers(spark, data_dir).join(given, "id", "left").select("id", "title", "year", label.alias("label"))
    return term_trends(stage(papers.where("label between 1 and 5 and year is not null")))


RELEVANCE_TRENDS_SQL = with_ctes(CURRENT_PAPERS_CTE, RUN_LABELS_CTE, WORD_GRAMS_CTE) + """
, relevant AS (SELECT acc.id, year, CASE WHEN split = 'train' THEN acc.label ELSE r.label END AS label
               FROM acc LEFT JOIN (SELECT * FROM run_labels WHERE run = 'meanft_v2') r USING (id)
               WHERE year IS NOT NULL AND CASE WHEN split = 'train' THEN acc.label ELSE r.label END BETWEEN 1 AND 5)
, years AS (SELECT year, count(*) AS papers FROM relevant GROUP BY year)
, used AS (SELECT term, year, count(*) AS n_papers, avg(label) AS mean_label FROM wgrams JOIN relevant USING (id) GROUP BY term, year)
, kept AS (SELECT term FROM used GROUP BY term HAVING sum(n_papers) >= 2)
SELECT u.term, u.year, u.n_papers, u.n_papers / y.papers AS share,
  CASE WHEN b.papers IS NOT NULL THEN u.n_papers / y.papers - coalesce(p.n_papers / b.papers, 0) END AS change, u.mean_label
FROM used u JOIN kept USING (term) JOIN years y ON y.year = u.year LEFT JOIN years b ON b.year = u.year - 1
LEFT JOIN used p ON p.term = u.term AND p.year = u.year - 1
"""
