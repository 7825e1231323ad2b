"""Plain SQL (DuckDB dialect) stating what several jobs return.

The jobs themselves are Spark DataFrame plans; these statements are an
independent, plain-SQL statement of the same results over the raw tables,
used by the test-suite to cross-check the Spark plans. Shared building
blocks are common table expressions composed below.
"""

# Current version per paper id, cleaned, with the reject reason (null = accepted).
CURRENT_PAPERS_CTE = r"""
cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM papers)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC,
      title ASC NULLS FIRST, venue ASC NULLS FIRST, year ASC NULLS FIRST,
      authors ASC NULLS FIRST, doi ASC NULLS FIRST, label ASC NULLS FIRST,
      split ASC NULLS FIRST) = 1
),
judged AS (
  SELECT *, CASE
      WHEN split IS NULL OR split NOT IN ('train', 'public', 'private') THEN 'bad_split'
      WHEN split = 'train' AND (label IS NULL OR label NOT BETWEEN 1 AND 5) THEN 'bad_label'
      WHEN split IN ('public', 'private') AND label IS NOT NULL THEN 'bad_label'
    END AS reason
  FROM cur
),
acc AS (
  SELECT id,
    coalesce(title, '') AS title,
    CASE WHEN nullif(lower(regexp_replace(venue, '^\s+|\s+$', '', 'g')), '') IS NULL THEN 'unknown'
         ELSE lower(regexp_replace(venue, '^\s+|\s+$', '', 'g')) END AS venue,
    CASE WHEN regexp_matches(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER)
    END AS year,
    coalesce(authors, '') AS authors,
    coalesce(doi, '') AS doi,
    label, split, ingested_at
  FROM judged WHERE reason IS NULL
),
tvv AS (SELECT DISTINCT venue FROM acc WHERE split IN ('public', 'private')),
acc_tv AS (
  SELECT acc.*, tvv.venue IS NOT NULL AS tv FROM acc LEFT JOIN tvv USING (venue)
)
"""

# Current score per (model, id) of the models usable for both halves.
STORED_SCORES_CTE = r"""
cur_scores AS (
  SELECT model, id, split, fold, score, scored_at FROM (SELECT DISTINCT * FROM model_scores)
  QUALIFY row_number() OVER (PARTITION BY model, id
      ORDER BY scored_at DESC, (CASE WHEN NOT isfinite(score) AND NOT isinf(score) THEN 1 ELSE 0 END) DESC, score DESC,
               split DESC, fold DESC) = 1
),
kept_models AS (
  SELECT model FROM cur_scores GROUP BY model
  HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
),
stored AS (
  SELECT c.model, c.id, c.split, c.fold, c.score FROM cur_scores c JOIN kept_models USING (model)
),
sanitized AS (
  SELECT model, id, split, fold,
    CASE WHEN NOT isfinite(score) THEN 0.0 ELSE score END AS score FROM stored
)
"""

# One label per (run, id): the row with the smallest line_no.
RUN_LABELS_CTE = r"""
run_labels AS (
  SELECT run, id, label FROM past_submissions
  QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY line_no, label) = 1
)
"""

# Base folds: seed 42, stratified by label in md5 order.
FOLDS_CTE = r"""
folds AS (
  SELECT id, label,
    CAST((row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) - 1) % 5 AS INTEGER) AS fold
  FROM acc WHERE split = 'train'
)
"""


# Current abstract per paper id: (id, abstract, fetched_at, is_text).
MERGED_ABSTRACTS_CTE = r"""
ab_keyed AS (
  SELECT TRY_CAST(regexp_replace(paper_key, '^\s+|\s+$', '', 'g') AS BIGINT) AS id, value_json, fetched_at
  FROM abstracts
  WHERE regexp_matches(regexp_replace(paper_key, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
),
ab_cur AS (
  SELECT * FROM ab_keyed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, value_json DESC) = 1
),
ab AS (
  SELECT id, fetched_at,
    coalesce(json_valid(value_json) AND json_type(value_json::JSON) = 'VARCHAR', false) AS is_text,
    CASE WHEN json_valid(value_json) AND json_type(value_json::JSON) = 'VARCHAR'
         THEN json_extract_string(value_json, '$') ELSE '' END AS abstract
  FROM ab_cur
)
"""

# Word n-grams (1..3) of accepted titles: (id, term, n, tf).
WORD_GRAMS_CTE = r"""
toks AS (SELECT id, regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}') AS t FROM acc),
wgrams AS (
  SELECT id, term, CAST(n AS INTEGER) AS n, CAST(count(*) AS INTEGER) AS tf FROM (
    SELECT id, n, array_to_string(t[i:i + n - 1], ' ') AS term
    FROM toks, range(1, 4) r(n), range(1, 1000) s(i) WHERE i + n - 1 <= len(t)
  ) GROUP BY id, term, n
)
"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
