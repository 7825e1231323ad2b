"""Trained text models: encoding composed texts, scoring them, and the submission built on the scores.

Any trained encoder or regressor can run here as a ``TextModel``. Those that come as tables are read from
there: an encoder is one vector per known word (``encoder_tokens``), a regressor a linear head on the
encoded text of one variant (``text_regressors``). A linear head averages like a number, so the heads of
all seeds and folds are averaged first and every text is scored once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.operators.calibration import DEFAULT_CUTS, cut_label, tune_cuts
from kappaflow.operators.encoders import TextModel, apply_model, word_vector_models
from kappaflow.operators.linear import dot_score
from kappaflow.plans import common as C
from kappaflow.plans.features import compose_texts, papers_with_folds
from kappaflow.plans.scores import train_scored, with_subsets
from kappaflow.plans.submissions import write_submission_run
from kappaflow.session import stage
from kappaflow.sources.runs import load_template
from kappaflow.sources.tables import read_table
from kappaflow.sources.writers import materialize, write_parquet

CUTS = ["cut1", "cut2", "cut3", "cut4"]


def array_of(agg, vector: str, width: int) -> Column:
    """Element-wise aggregate of vectors that have up to ``width`` elements."""
    values = F.array(*[agg(F.get(vector, F.lit(i)).cast("double")) for i in range(width)])
    return F.filter(values, lambda v: v.isNotNull())


def vector_width(df: DataFrame, vector: str) -> int:
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def encode_texts(texts: DataFrame, encoders: dict[str, TextModel], reads: set[tuple[str, str]] | None = None) -> DataFrame:
    """(id, encoder, variant, vec): every text (id, variant, text) as each encoder sees it; null without a known token.

    ``reads`` limits which encoder reads which variant. Encoders run one after the other, each in batches.
    """
    parts = []
    for name, model in encoders.items():
        own = texts if reads is None else texts.where(F.col("variant").isin([v for e, v in reads if e == name]))
        parts.append(apply_model(own.select("id", "variant", "text"), model)
                     .select("id", F.lit(name).alias("encoder"), "variant", "vec"))
    return reduce(DataFrame.union, parts)


def stored_encoders(spark: SparkSession, data_dir: str, **words: str) -> dict[str, tuple[TextModel, int]]:
    """The encoders of the data folder, with the width of their vectors."""
    tokens = read_table(spark, data_dir, "encoder_tokens").groupBy("encoder", "token").agg(F.min("vec").alias("vec"))
    return word_vector_models(tokens, **words)


def embed_texts(spark: SparkSession, data_dir: str, encoders: dict[str, tuple[TextModel, int]] | None = None) -> DataFrame:
    """(id, encoder, variant, vec): one pooled vector per paper, trained encoder and text variant.

    ``encoders`` are any text models with the width of their vectors, by default those of the data folder.
    A text without a known token gets zeros.
    """
    encoders = encoders or stored_encoders(spark, data_dir)
    vectors = encode_texts(stage(compose_texts(spark, data_dir)), {name: model for name, (model, _) in encoders.items()})
    width = F.create_map(*(F.lit(x) for name, (_, width) in encoders.items() for x in (name, width)))
    return vectors.select("id", "encoder", "variant", F.coalesce("vec", F.array_repeat(F.lit(0.0), width[F.col("encoder")])).alias("vec"))


def run_embed_texts(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Store the encoded texts (partitioned by variant); a complete stored copy is reused."""
    return materialize(spark, embed_texts(spark, data_dir), out_path, reuse=True, partition_by=["variant"])


def averaged_heads(regressors: DataFrame) -> DataFrame:
    """(model, encoder, variant, fold, w, b): heads averaged over seeds; fold -1 averages all folds too."""
    heads = regressors.dropDuplicates(["model", "fold", "seed"])
    return (heads.withColumn("fold", F.explode(F.array("fold", F.lit(-1))))
            .groupBy("model", "encoder", "variant", "fold")
            .agg(array_of(F.avg, "weights", vector_width(heads, "weights")).alias("w"), F.avg("bias").alias("b")))


def score_papers(papers: DataFrame, texts: DataFrame, encoders: dict[str, TextModel], regressors: DataFrame) -> DataFrame:
    """(model, id, split, score) of trained linear heads on the texts of ``papers`` (id, split, fold).

    A training paper is scored by the heads that did not see its fold, a test paper by
    all heads. A text without any token that the encoder knows has a null score.
    """
    heads = stage(averaged_heads(regressors))
    reads = {(r["encoder"], r["variant"]) for r in heads.select("encoder", "variant").distinct().collect()}
    vectors = encode_texts(texts, {name: model for name, model in encoders.items() if name in {e for e, _ in reads}}, reads)
    return (papers.select("id", "split", F.coalesce("fold", F.lit(-1)).alias("fold")).join(vectors, "id")
            .join(heads, ["encoder", "variant", "fold"])
            .select("model", "id", "split", dot_score("vec", F.col("w"), F.col("b")).alias("score")))


@dataclass(frozen=True)
class Regressor:
    """A trained model that turns a text of one variant into a score, and the fold that it has not seen."""

    name: str
    variant: str
    fold: int
    model: TextModel


def score_with_regressors(papers: DataFrame, texts: DataFrame, regressors: list[Regressor]) -> DataFrame:
    """(model, id, split, score) of any trained regressors, such as fine-tuned networks, on the texts of ``papers``.

    A training paper gets the mean score of the seeds that did not see its fold, a test paper that of
    all regressors of a name. Each regressor reads only the texts that it has to score.
    """
    rows = stage(papers.select("id", "split", "fold").join(texts, "id"))
    parts = []
    for r in regressors:
        own = rows.where((F.col("variant") == r.variant) & (F.col("fold").isNull() | (F.col("fold") == r.fold)))
        parts.append(apply_model(own.select("id", "split", "text"), r.model).select(F.lit(r.name).alias("model"), "id", "split", F.get("vec", F.lit(0)).alias("score")))
    return reduce(DataFrame.union, parts).groupBy("model", "id", "split").agg(F.avg("score").alias("score"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, id, split, score): trained text regressors applied to every accepted paper."""
    encoders = {name: model for name, (model, _) in stored_encoders(spark, data_dir).items()}
    return score_papers(papers_with_folds(spark, data_dir), stage(compose_texts(spark, data_dir)), encoders,
                        read_table(spark, data_dir, "text_regressors"))


def text_scorer(spark: SparkSession, data_dir: str, variant: str) -> Callable[[DataFrame], DataFrame]:
    """What adds a ``score`` to rows with a ``text`` of ``variant``: the mean of the stored regressors' scores, 9 places.

    Folds count alike within a model, and seeds within a fold. Means of linear heads are linear heads, so each
    encoder reads a text once. A text without a known word counts as a vector of zeros.
    """
    heads = read_table(spark, data_dir, "text_regressors").where(F.col("variant") == variant).dropDuplicates(["model", "fold", "seed"])
    width, keys = vector_width(heads, "weights"), ["encoder", "model", "fold"]
    while len(keys) > 1:
        heads = heads.groupBy(*keys).agg(array_of(F.avg, "weights", width).alias("weights"), F.avg("bias").alias("bias"))
        keys.pop()
    models = heads.collect()  # one row per model
    if not models:
        raise ValueError(f"no stored regressor reads {variant}")
    encoders = stored_encoders(spark, data_dir, pattern=r"\w{2,}")
    bias = sum(m["bias"] for m in models) / len(models)

    def score(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("score", F.lit(bias))
        for name in sorted({m["encoder"] for m in models}):
            weights = np.sum([m["weights"] for m in models if m["encoder"] == name], axis=0) / len(models)
            rows = (apply_model(rows.withColumn("words", F.col("text")), encoders[name][0], "words")
                    .withColumn("score", F.col("score") + F.coalesce(dot_score("vec", weights, 0.0), F.lit(0.0))).drop("vec"))
        return rows.withColumn("score", F.round("score", 9))

    return score


# ---------------------------------------------------------------- submission

def text_blend(scores: DataFrame) -> DataFrame:
    """(id, score): mean of a paper's scores over the models that have one, 9 places."""
    return scores.groupBy("id").agg(F.round(F.avg("score"), 9).alias("score"))


def tuned_cuts(papers: DataFrame, blend: DataFrame) -> DataFrame:
    """One row with the cuts that suit the training papers of test venues."""
    rows = train_scored(papers, blend.where("score is not null")).filter("tv")
    return tune_cuts(rows.select(F.lit(0).alias("__k"), "label", "score"), ["__k"], "label", "score")


def cut_template(template: DataFrame, papers: DataFrame, blend: DataFrame, cuts: DataFrame) -> DataFrame:
    """(line_no, id, label) of every template line.

    An id without a score takes the mean training label as its score. Without any
    training paper to tune on, the default cuts apply.
    """
    prior = papers.filter(F.col("split") == "train").agg(F.lit(0).alias("__k"), F.avg("label").alias("prior"))
    one = prior.join(cuts, "__k", "left").select("__k", "prior", F.coalesce(
        F.when(F.col("cut1").isNotNull(), F.array(*CUTS)), F.array(*[F.lit(c) for c in DEFAULT_CUTS])).alias("cuts"))
    labelled = (template.select("line_no", "id", F.lit(0).alias("__k")).join(blend, "id", "left")
                .join(F.broadcast(one), "__k")
                .select("line_no", "id", cut_label(F.coalesce("score", "prior"), F.col("cuts")).alias("label")))
    return C.override_frontmatter(labelled, papers).select("line_no", "id", "label")


def text_model_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, id, label) of the template from trained text models and tuned cuts."""
    papers = C.papers_tv(spark, data_dir)
    blend = stage(text_blend(score_texts(spark, data_dir)))
    return cut_template(load_template(spark, data_dir), papers, blend, tuned_cuts(papers, blend))


def run_text_model_submission(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """The whole job: stores every model's scores, the tuned QWK of models and blend, the
    chosen cuts, and the submission with its checks against the template."""
    papers = C.papers_tv(spark, data_dir)
    scores = materialize(spark, score_texts(spark, data_dir), f"{out_dir}/scores", reuse=False)
    blend = stage(text_blend(scores))
    judged = scores.select("model", "id", "score").unionByName(blend.select(F.lit("blend").alias("model"), "id", "score"))
    rows = with_subsets(train_scored(papers, judged.where("score is not null")))
    write_parquet(tune_cuts(rows, ["model", "subset"], "label", "score"), f"{out_dir}/tuned_qwk")
    cuts = materialize(spark, tuned_cuts(papers, blend), f"{out_dir}/cuts", reuse=False)
    template = load_template(spark, data_dir)
    return write_submission_run(spark, cut_template(template, papers, blend, cuts), template, C.tv_target(papers),
                                out_dir, {"strategy": "tuned cuts", "score": "mean of trained text models"})
