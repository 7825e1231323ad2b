"""Feature jobs: text cleaning, templates, rules, metadata, n-grams, folds,
target encodings and unit embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kappaflow.functions import text as tx
from kappaflow.operators.encoding import fold_mean_encoding, label_prior, smoothed_oof_encoding
from kappaflow.operators.folds import DEFAULT_SEEDS, stratified_folds as assign_folds
from kappaflow.operators.tfidf import indexed_vocabulary
from kappaflow.plans import common as C
from kappaflow.plans.ingest import enriched_papers
from kappaflow.plans.profiling import NORM_TITLE_SQL
from kappaflow.plans.sql import CURRENT_PAPERS_CTE, FOLDS_CTE, MERGED_ABSTRACTS_CTE, with_ctes
from kappaflow.session import stage
from kappaflow.sources.papers import accepted_papers, with_tv
from kappaflow.sources.vectors import load_unit_vectors

FOLD_IDS = [0, 1, 2, 3, 4]


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, norm_title): plain lower-case ASCII words of the title."""
    return accepted_papers(spark, data_dir).select("id", tx.normalize_title(F.col("title")).alias("norm_title"))


NORMALIZE_TITLES_SQL = with_ctes(CURRENT_PAPERS_CTE) + f"""
SELECT id, {NORM_TITLE_SQL} AS norm_title FROM acc
"""


def compose_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, variant, text) for the six model input templates."""
    p = enriched_papers(spark, data_dir)
    year_text = F.coalesce(F.col("year").cast("string"), F.lit(""))
    texts = F.array(*[
        F.struct(F.lit(v).alias("variant"),
                 tx.compose_text(v, F.col("title"), F.col("abstract"), F.col("venue"), year_text).alias("text"))
        for v in tx.TEXT_VARIANTS])
    return p.select("id", F.explode(texts).alias("t")).select("id", "t.variant", "t.text")


def frontmatter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, broad, strict): the override rule and the feature rule."""
    return accepted_papers(spark, data_dir).select(
        "id", tx.is_frontmatter_broad(F.col("title")).alias("broad"),
        tx.frontmatter_strict(F.col("title")).cast("int").alias("strict"))


_ORD_SQL = r"\d+(st|nd|rd|th)\s+international\s+(conference|workshop|symposium)"
FRONTMATTER_FLAGS_SQL = with_ctes(CURRENT_PAPERS_CTE) + rf"""
SELECT id,
  regexp_matches(lower(title), 'proceedings?\s+of\s+the|foreword|preface|{_ORD_SQL}|editorial|table\s+of\s+contents') AS broad,
  CAST(CASE
    WHEN contains(lower(title), 'artificial intelligence in medicine') THEN 0
    WHEN regexp_matches(lower(title), '{_ORD_SQL}') THEN 1
    WHEN contains(lower(title), 'proceedings') AND (contains(lower(title), 'workshop') OR contains(lower(title), 'conference')
         OR contains(lower(title), 'symposium') OR contains(lower(title), 'co-located')) THEN 1
    WHEN contains(lower(title), 'co-located with') THEN 1
    ELSE 0 END AS INTEGER) AS strict
FROM acc
"""


def venue_year_key(venue, year):
    """'<venue>_<floor(year / 2)>', or '<venue>_na' when the year is unknown."""
    return F.when(year.isNull(), F.concat(venue, F.lit("_na"))).otherwise(
        F.concat(venue, F.lit("_"), F.floor(year / 2).cast("bigint").cast("string")))


def metadata_frame(papers: DataFrame) -> DataFrame:
    venues = papers.select(F.lit(0).alias("fold"), F.col("venue").alias("term")).distinct()
    venue_ids = indexed_vocabulary(venues).select(F.col("term").alias("venue"), F.col("idx").alias("venue_id"))
    return papers.join(venue_ids, "venue").select(
        "id",
        tx.author_count(F.col("authors")).cast("int").alias("n_auth"),
        F.length("title").cast("int").alias("title_len"),
        tx.word_count(F.col("title")).cast("int").alias("title_wc"),
        F.col("doi").startswith("10.").cast("int").alias("has_doi10"),
        (F.coalesce(F.col("year"), F.lit(2020)) - 2016).cast("int").alias("yearn"),
        "venue_id",
        venue_year_key(F.col("venue"), F.col("year")).alias("venue_year_key"),
        *tx.keyword_flags(F.col("title")))


def metadata_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper: author count, title size, DOI form, year offset, venue index,
    venue-year key and twelve keyword flags."""
    return metadata_frame(accepted_papers(spark, data_dir))


_KW_SQL = ",\n  ".join(f"CAST(contains(lower(title), '{sub}') AS INTEGER) AS {name}" for name, sub in tx.KEYWORDS)
METADATA_FEATURES_SQL = with_ctes(CURRENT_PAPERS_CTE) + f"""
, vid AS (SELECT venue, CAST(row_number() OVER (ORDER BY venue) - 1 AS INTEGER) AS venue_id
          FROM (SELECT DISTINCT venue FROM acc))
SELECT id,
  CAST(CASE WHEN authors = '' THEN 0 ELSE length(authors) - length(replace(authors, ',', '')) + 1 END AS INTEGER) AS n_auth,
  CAST(length(title) AS INTEGER) AS title_len,
  CAST(len(list_filter(regexp_split_to_array(title, '\\s+'), lambda x: x <> '')) AS INTEGER) AS title_wc,
  CAST(starts_with(doi, '10.') AS INTEGER) AS has_doi10,
  CAST(coalesce(year, 2020) - 2016 AS INTEGER) AS yearn,
  venue_id,
  CASE WHEN year IS NULL THEN venue || '_na' ELSE venue || '_' || CAST(floor(year / 2) AS BIGINT) END AS venue_year_key,
  {_KW_SQL}
FROM acc JOIN vid USING (venue)
"""


def word_ngram_counts(papers: DataFrame, lo: int = 1, hi: int = 3, text_col: str = "title") -> DataFrame:
    """(id, term, n, tf) of the word analyzer."""
    grams = papers.select("id", F.explode(tx.word_ngram_array(F.col(text_col), lo, hi)).alias("g"))
    return (grams.groupBy("id", F.col("g.term").alias("term"), F.col("g.n").alias("n"))
            .agg(F.count(F.lit(1)).cast("int").alias("tf")))


def char_ngram_counts(papers: DataFrame, lo: int = 3, hi: int = 6, text_col: str = "title") -> DataFrame:
    """(id, term, tf) of the character analyzer.

    Each row is one paper, so its terms are counted where it is read: equal ones stand side by side once they are sorted.
    """
    grams = papers.select("id", F.array_sort(tx.char_ngram_array(F.col(text_col), lo, hi)).alias("g")).where(F.size("g") > 0)
    first = F.filter(F.sequence(F.lit(0), F.size("g") - 1), lambda i: (i == 0) | (F.get("g", i) != F.get("g", i - 1)))
    ends = F.concat(F.slice("first", 2, F.size("first")), F.array(F.size("g")))
    runs = F.zip_with("first", ends, lambda i, end: F.struct(F.get("g", i).alias("term"), (end - i).alias("tf")))
    return grams.withColumn("first", first).select("id", F.explode(runs).alias("r")).select("id", "r.term", "r.tf")


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word uni-, bi- and trigrams of raw titles with their counts per paper."""
    return word_ngram_counts(accepted_papers(spark, data_dir)).select("id", "term", "n", "tf")


WORD_NGRAMS_SQL = with_ctes(CURRENT_PAPERS_CTE) + r"""
, toks AS (SELECT id, regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}') AS t FROM acc)
, grams AS (
  SELECT id, n, array_to_string(t[i:i + n - 1], ' ') AS term
  FROM toks, range(1, 4) r(n), range(1, 1000) s(i)
  WHERE i + n - 1 <= len(t)
)
SELECT id, term, CAST(n AS INTEGER) AS n, CAST(count(*) AS INTEGER) AS tf FROM grams GROUP BY id, term, n
"""


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character 3..6-grams within space-padded words of lower-cased titles."""
    return char_ngram_counts(accepted_papers(spark, data_dir)).select("id", "term", "tf")


def stratified_folds(spark: SparkSession, data_dir: str, seeds=None) -> DataFrame:
    """(seed, id, label, fold) for every valid training row and seed."""
    train = accepted_papers(spark, data_dir).filter(F.col("split") == "train")
    return assign_folds(train, seeds if seeds is not None else DEFAULT_SEEDS)


STRATIFIED_FOLDS_SQL = with_ctes(CURRENT_PAPERS_CTE) + """
SELECT CAST(seed AS INTEGER) AS seed, id, label,
  CAST((row_number() OVER (PARTITION BY seed, label ORDER BY md5(CAST(seed AS VARCHAR) || ':' || CAST(id AS VARCHAR)), id) - 1) % 5 AS INTEGER) AS fold
FROM acc, (VALUES (42), (123), (456), (789), (1234)) s(seed) WHERE split = 'train'
"""


def papers_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted papers (tv-flagged) with the base-seed fold, stored once per call."""
    return stage(C.with_folds(with_tv(accepted_papers(spark, data_dir))))


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold smoothed mean label per venue (m=10) and venue-year key (m=15)."""
    p = papers_with_folds(spark, data_dir).withColumn(
        "vy", venue_year_key(F.col("venue"), F.col("year")))
    train = p.filter(F.col("split") == "train")
    prior = label_prior(train)
    te_v = smoothed_oof_encoding(p, train, "venue", 10.0, prior, "te_venue")
    te_vy = smoothed_oof_encoding(p, train, "vy", 15.0, prior, "te_venue_year")
    return p.select("id", "split").join(te_v, "id").join(te_vy, "id")


TARGET_ENCODE_SQL = with_ctes(CURRENT_PAPERS_CTE, FOLDS_CTE) + """
, p AS (SELECT acc.*, f.fold,
        CASE WHEN year IS NULL THEN venue || '_na' ELSE venue || '_' || CAST(floor(year / 2) AS BIGINT) END AS vy
        FROM acc LEFT JOIN folds f USING (id))
, tr AS (SELECT * FROM p WHERE split = 'train')
, prior AS (SELECT avg(label) AS prior FROM tr)
SELECT p.id, p.split,
  ((SELECT coalesce(sum(label), 0) FROM tr WHERE tr.venue = p.venue AND (p.fold IS NULL OR tr.fold <> p.fold))
    + 10 * prior.prior)
  / ((SELECT count(*) FROM tr WHERE tr.venue = p.venue AND (p.fold IS NULL OR tr.fold <> p.fold)) + 10) AS te_venue,
  ((SELECT coalesce(sum(label), 0) FROM tr WHERE tr.vy = p.vy AND (p.fold IS NULL OR tr.fold <> p.fold))
    + 15 * prior.prior)
  / ((SELECT count(*) FROM tr WHERE tr.vy = p.vy AND (p.fold IS NULL OR tr.fold <> p.fold)) + 15) AS te_venue_year
FROM p, prior
"""


def fold_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """(fold, id, value): per fold, unsmoothed mean label of the venue outside the fold."""
    p = papers_with_folds(spark, data_dir)
    train = p.filter(F.col("split") == "train")
    return fold_mean_encoding(p, train, "venue", FOLD_IDS)


FOLD_MEAN_ENCODE_SQL = with_ctes(CURRENT_PAPERS_CTE, FOLDS_CTE) + """
, tr AS (SELECT acc.*, f.fold FROM acc JOIN folds f USING (id))
SELECT CAST(f AS INTEGER) AS fold, acc.id,
  coalesce((SELECT avg(label) FROM tr WHERE tr.venue = acc.venue AND tr.fold <> f),
           (SELECT avg(label) FROM tr WHERE tr.fold <> f)) AS value
FROM acc, range(0, 5) r(f)
"""


def oof_label_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fit of the training mean label: out-of-fold and fold-averaged test scores."""
    p = papers_with_folds(spark, data_dir)
    train = p.filter(F.col("split") == "train")
    per_fold = train.groupBy("fold").agg(F.sum("label").cast("double").alias("s"), F.count(F.lit(1)).alias("c"))
    tot = per_fold.agg(F.sum("s").alias("ts"), F.sum("c").alias("tc"))
    fold_means = (per_fold.withColumn("__k", F.lit(0)).join(tot.withColumn("__k", F.lit(0)), "__k")
                  .select("fold", ((F.col("ts") - F.col("s")) / (F.col("tc") - F.col("c"))).alias("m")))
    test_score = fold_means.agg(F.avg("m").alias("test_m"))
    return (p.select("id", "split", "fold")
            .join(F.broadcast(fold_means), "fold", "left")
            .withColumn("__k", F.lit(0)).join(F.broadcast(test_score.withColumn("__k", F.lit(0))), "__k")
            .select("id", "split", F.col("fold").cast("int").alias("fold"),
                    F.when(F.col("split") == "train", F.col("m")).otherwise(F.col("test_m")).alias("score")))


OOF_LABEL_MEAN_SQL = with_ctes(CURRENT_PAPERS_CTE, FOLDS_CTE) + """
, fm AS (SELECT f AS fold, (SELECT avg(label) FROM folds WHERE folds.fold <> f) AS m FROM range(0, 5) r(f))
SELECT acc.id, acc.split, folds.fold,
  CASE WHEN acc.split = 'train' THEN (SELECT m FROM fm WHERE fm.fold = folds.fold)
       ELSE (SELECT avg(m) FROM fm) END AS score
FROM acc LEFT JOIN folds USING (id)
"""


def l2_normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, encoder, variant, norm, unit) of every current paper embedding."""
    return load_unit_vectors(spark, data_dir)


L2_NORMALIZE_VECTORS_SQL = """
WITH cur AS (
  SELECT * FROM paper_vectors
  QUALIFY row_number() OVER (PARTITION BY id, encoder, variant ORDER BY computed_at DESC, vec ASC) = 1
), n AS (
  SELECT id, encoder, variant, vec,
    sqrt(list_sum(list_transform(vec, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm FROM cur
)
SELECT id, encoder, variant, norm,
  CASE WHEN norm = 0 THEN list_transform(vec, lambda x: 0.0::DOUBLE)
       ELSE list_transform(vec, lambda x: CAST(x AS DOUBLE) / norm) END AS unit
FROM n
"""



def _compose_sql() -> str:
    trim = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    t, a, v, y = "e.title", "e.abstract", "e.venue", "coalesce(CAST(e.year AS VARCHAR), '')"
    long_ = f"length({a}) > 20"
    variants = {
        "title": t,
        "titabs": trim.format(x=f"{t} || '. ' || {a}"),
        "titleabs": f"CASE WHEN {long_} THEN {t} || '. ' || {a} ELSE {t} END",
        "venue_title": f"'venue: ' || {v} || '. ' || {t}",
        "venue_titabs": trim.format(x=f"'venue: ' || {v} || '. ' || {t} || '. ' || {a}"),
        "venue_year": (f"'venue: ' || {v} || ' | year: ' || {y} || ' | ' || {t} || '.' "
                       f"|| CASE WHEN {long_} THEN ' ' || {a} ELSE '' END"),
    }
    union = "\nUNION ALL ".join(f"SELECT e.id, '{k}' AS variant, {expr} AS text FROM e" for k, expr in variants.items())
    return with_ctes(CURRENT_PAPERS_CTE, MERGED_ABSTRACTS_CTE) + f"""
, e AS (SELECT acc.*, coalesce(ab.abstract, '') AS abstract FROM acc LEFT JOIN ab USING (id))
{union}
"""


COMPOSE_TEXTS_SQL = _compose_sql()

CHAR_NGRAMS_SQL = with_ctes(CURRENT_PAPERS_CTE) + r"""
, words AS (SELECT id, ' ' || w || ' ' AS w
            FROM (SELECT id, unnest(regexp_split_to_array(lower(title), '\s+')) AS w FROM acc) WHERE w <> '')
, grams AS (SELECT id, substr(w, s, n) AS term
            FROM (SELECT id, w, n, unnest(range(1, length(w) - n + 2)) AS s FROM words, range(3, 7) r(n)
                  WHERE n <= length(w)))
SELECT id, term, CAST(count(*) AS INTEGER) AS tf FROM grams GROUP BY id, term
"""
