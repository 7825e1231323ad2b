"""URL filters: rules for hosts and paths, and boosted trees on lexical features for all other URLs."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.llm.blocks import hashed_sample, table
from kappaflow.session import stage

#: (host, path, verdict); a rule holds for the host and its subdomains where the path begins so.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Most labelled URLs that the trees are fitted on, taken by a hash of their ids.
TRAIN_ROWS = 20_000
FOLDS = 4
FEATURES = ["url_length", "host_length", "path_length", "depth", "host_parts", "digit_ratio", "entropy", "parameters",
            "dashes", "secure", "suffix_urls", "suffix_blocked"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host`` (A-Z lower-cased) and ``path``; both empty for null or without ``://``."""
    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return pages.select("page_id", url.alias("url"), F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER).alias("host"),
                        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def longest_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as a struct of ``rule`` and ``verdict``, or null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit(path))
        out = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that a URL shows by itself, and ``suffix``, the last part of its host."""
    letters = F.split("url", "")
    size = F.greatest(F.length("url"), F.lit(1))
    share = lambda c: (F.size("letters") - F.size(F.array_remove("letters", c))) / size
    return (urls.withColumn("letters", letters).withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "url_length": F.length("url"), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.regexp_count("path", F.lit("/[^/]")), "host_parts": F.regexp_count("host", F.lit(r"[^.]+")),
        "digit_ratio": F.regexp_count("url", F.lit("[0-9]")) / size,
        "entropy": F.aggregate(F.array_distinct("letters"), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c))),
        "parameters": F.regexp_count(F.substring_index("url", "#", 1), F.lit("[?&][^&=]+=")),
        "dashes": F.regexp_count("url", F.lit("[-_]")), "secure": F.startswith("url", F.lit("https:")).cast("int"),
    }).drop("letters"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Allow or block every URL: by the longest rule that fits, else by trees trained on labelled URLs.

    ``pages`` needs ``page_id`` and ``url``. ``labels`` (``page_id``, ``blocked`` 0 or 1) trains the trees; without
    them, the URLs that a rule decides are the labelled ones. Statistics of a host's suffix come from labelled URLs of
    other folds, so that no URL sees its own label. Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_score``. Null and malformed URLs are judged by their features like others. With labels of one kind or
    none, undecided URLs get that kind or are allowed. Repeated pages are judged one by one. A page with several labels
    counts as blocked if one of them says so. An empty table gives an empty result.
    """
    urls = url_parts(pages).withColumn("decided", longest_rule(RULES if rules is None else rules))
    rows = lexical_features(urls).withColumn("fold", F.pmod(F.xxhash64("page_id"), F.lit(FOLDS)))
    if labels is None:
        rows = rows.withColumn("blocked", (F.col("decided.verdict") == "block").cast("int"))
    else:
        marks = labels.groupBy("page_id").agg(F.max(F.col("blocked").cast("int")).alias("blocked"))
        rows = rows.join(marks, "page_id", "left")
    rows = stage(rows)

    folds = rows.groupBy("suffix", "fold").agg(F.count("*").alias("urls"), F.count("blocked").alias("n"), F.sum("blocked").alias("hits"))
    total = folds.groupBy("suffix").agg(F.sum("urls").alias("urls"), F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    known = folds.select("suffix", "fold", F.col("n").alias("own_n"), F.col("hits").alias("own_hits")).join(total, "suffix").select(
        "suffix", "fold", F.log1p("urls").alias("suffix_urls"),
        F.expr("(coalesce(hits, 0) - coalesce(own_hits, 0) + 5) / (n - own_n + 10)").alias("suffix_blocked"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.join(known, ["suffix", "fold"]))

    train = stage(hashed_sample(vectors.where("blocked is not null"), "page_id", TRAIN_ROWS)
                  .select("features", F.col("blocked").cast("double").alias("label")))
    kinds = [r["label"] for r in train.select("label").distinct().collect()]
    if len(kinds) == 2:
        model = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=17).fit(train)
        scored = model.transform(vectors).withColumn("block_score", vector_to_array("probability")[1])
    else:
        scored = vectors.withColumn("block_score", F.lit(kinds[0] if kinds else 0.0))
    return scored.select("page_id", "host", "path", "decided.rule", F.coalesce(
        "decided.verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow")).alias("verdict"), "block_score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on every URL of the ``pages`` table."""
    return judge_urls(table(spark, data_dir, "pages"))
