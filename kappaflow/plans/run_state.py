"""What a labelling run knows about the papers, stored for later runs, and the check that it still holds.

Labels, test-venue flags and front-matter flags take a pass over all exports to
derive. A run may save them; before another run labels from the saved copy, the copy
is compared with the current papers and template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.functions.text import is_frontmatter_broad
from kappaflow.operators.calibration import counts_target, rank_calibrate
from kappaflow.plans import common as C
from kappaflow.sources.papers import with_tv
from kappaflow.sources.runs import load_template
from kappaflow.sources.writers import write_parquet

CHECKS = ["labels", "test_venues", "front_matter", "ids"]


def run_state(accepted: DataFrame) -> DataFrame:
    """(check, id, value): labels and tv flags of training papers, front-matter flags of test papers."""
    fact = lambda check, value: F.struct(F.lit(check).alias("check"), value.cast("int").alias("value"))
    train = F.array(fact("labels", F.col("label")), fact("test_venues", F.col("tv")))
    test = F.array(fact("front_matter", is_frontmatter_broad(F.col("title"))))
    facts = F.explode(F.when(F.col("is_test"), test).otherwise(train)).alias("f")
    return with_tv(accepted).select("id", facts).select("f.check", "id", "f.value")


def compare_state(stored: DataFrame, current: DataFrame, template: DataFrame) -> DataFrame:
    """One row per check: ids on each side, ids missing, extra or of another value, and whether all agree."""
    no_value = F.lit(None).cast("int").alias("value")
    saved_ids = stored.where("check = 'front_matter'").select(F.lit("ids").alias("check"), "id", no_value)
    asked_ids = template.select(F.lit("ids").alias("check"), "id", no_value).distinct()
    old = stored.unionByName(saved_ids).select("check", "id", F.struct("value").alias("old"))
    new = current.unionByName(asked_ids).select("check", "id", F.struct("value").alias("new"))
    both = old.join(new, ["check", "id"], "full")
    found = both.groupBy("check").agg(
        F.count("old").alias("n_stored"), F.count("new").alias("n_current"),
        F.count_if(F.col("old").isNull()).alias("n_missing"), F.count_if(F.col("new").isNull()).alias("n_extra"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()
                   & ~F.col("old.value").eqNullSafe(F.col("new.value"))).alias("n_differ"))
    checks = stored.sparkSession.createDataFrame([(c,) for c in CHECKS], "check string")
    return (checks.join(found, "check", "left").fillna(0)
            .withColumn("ok", F.col("n_missing") + F.col("n_extra") + F.col("n_differ") == 0))


def check_stored_run(spark: SparkSession, data_dir: str, stored: DataFrame) -> DataFrame:
    """Compare a stored state with the current papers and template of a data folder."""
    return compare_state(stored, run_state(C.accepted_papers(spark, data_dir)), load_template(spark, data_dir))


def save_run_state(spark: SparkSession, data_dir: str, path: str) -> None:
    write_parquet(run_state(C.accepted_papers(spark, data_dir)), path)


def label_from_stored_run(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """(line_no, id, label): the mean-score submission with labels and masks of a stored run.

    Fails unless every check of the stored run is ok.
    """
    state = spark.read.parquet(path)
    stale = check_stored_run(spark, data_dir, state).where("not ok").collect()
    if stale:
        raise ValueError("the stored run is out of date: " + "; ".join(
            f"{r['check']}: {r.n_missing} missing, {r.n_extra} extra, {r.n_differ} differ" for r in stale))
    comparable = state.where("check = 'labels'").join(
        state.where("check = 'test_venues' and value = 1").select("id"), "id", "left_semi")
    target = counts_target(C.label_counts(comparable.select(F.col("value").alias("label"))))
    template = C.scored_template(load_template(spark, data_dir), C.mean_test_score(C.stored(spark, data_dir)))
    front = state.where("check = 'front_matter'").select("id", F.col("value").alias("front"))
    return (rank_calibrate(template, [], "score", target).join(front, "id", "left")
            .select("line_no", "id", F.when(F.col("front") == 1, 1).otherwise(F.col("label")).cast("int").alias("label")))
