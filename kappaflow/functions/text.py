"""Column expressions for cleaning and describing paper records.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of every kind (Spark's trim removes spaces only).
_EDGE_WS = r"^\s+|\s+$"

# A decimal number as exported in the year column: '2019', '2019.0', '.5'.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Front-matter title patterns (lower-cased title, unanchored search).
ORDINAL_EVENT = r"\d+(st|nd|rd|th)\s+international\s+(conference|workshop|symposium)"
BROAD_FRONTMATTER = (r"proceedings?\s+of\s+the|foreword|preface|" + ORDINAL_EVENT
                     + r"|editorial|table\s+of\s+contents")

# Keyword flags of the metadata features: output column and title substring.
KEYWORDS = [
    ("kw_answer", "answer set"),
    ("kw_asp", "asp"),
    ("kw_logic", "logic program"),
    ("kw_neural", "neural"),
    ("kw_deep", "deep"),
    ("kw_explai", "explain"),
    ("kw_probab", "probabilist"),
    ("kw_reason", "reasoning"),
    ("kw_constr", "constraint"),
    ("kw_ontolo", "ontolog"),
    ("kw_argume", "argument"),
    ("kw_planni", "planning"),
]

# A word of the word analyzer: two or more Unicode letters, digits or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(col, _EDGE_WS, "")


def venue_key(col: Column) -> Column:
    """Venue as a grouping key: trimmed, lower-cased, 'unknown' when missing."""
    v = F.lower(strip_ws(col))
    return F.when(v.isNull() | (v == ""), F.lit("unknown")).otherwise(v)


def parse_year(col: Column) -> Column:
    """Year text read as a decimal number and truncated toward zero; else null."""
    t = strip_ws(col)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("decimal(38,10)").try_cast("int"))


def normalize_title(col: Column) -> Column:
    """Plain lower-case ASCII words: entities resolved, symbols to spaces."""
    t = F.lower(F.coalesce(col, F.lit("")))
    t = F.replace(t, F.lit("&amp;"), F.lit(" and "))
    t = F.replace(t, F.lit("&apos;"), F.lit("'"))
    t = F.replace(t, F.lit("&quot;"), F.lit(" "))
    t = F.regexp_replace(t, r"[^a-z0-9\s+\-]", " ")
    t = F.regexp_replace(t, r"\s+", " ")
    return strip_ws(t)


def is_frontmatter_broad(title: Column) -> Column:
    """Broad front-matter rule used for the final label override."""
    return F.lower(F.coalesce(title, F.lit(""))).rlike(BROAD_FRONTMATTER)


def frontmatter_strict(title: Column) -> Column:
    """Strict front-matter rule (0/1) used as a model feature; first match wins."""
    t = F.lower(F.coalesce(title, F.lit("")))
    has_event = (t.contains("workshop") | t.contains("conference")
                 | t.contains("symposium") | t.contains("co-located"))
    return (F.when(t.contains("artificial intelligence in medicine"), 0)
            .when(t.rlike(ORDINAL_EVENT), 1)
            .when(t.contains("proceedings") & has_event, 1)
            .when(t.contains("co-located with"), 1)
            .otherwise(0))


def is_long(abstract: Column) -> Column:
    """An abstract is usable ("long") when it has more than 20 characters."""
    return F.coalesce(F.length(abstract), F.lit(0)) > 20


def compose_text(variant: str, title: Column, abstract: Column, venue: Column,
                 year_text: Column) -> Column:
    """One of the six model input texts built from a paper's fields."""
    t = F.coalesce(title, F.lit(""))
    a = F.coalesce(abstract, F.lit(""))
    v = F.coalesce(venue, F.lit(""))
    y = F.coalesce(year_text, F.lit(""))
    if variant == "title":
        return t
    if variant == "titabs":
        return strip_ws(F.concat(t, F.lit(". "), a))
    if variant == "titleabs":
        return F.when(is_long(a), F.concat(t, F.lit(". "), a)).otherwise(t)
    if variant == "venue_title":
        return F.concat(F.lit("venue: "), v, F.lit(". "), t)
    if variant == "venue_titabs":
        return strip_ws(F.concat(F.lit("venue: "), v, F.lit(". "), t, F.lit(". "), a))
    if variant == "venue_year":
        head = F.concat(F.lit("venue: "), v, F.lit(" | year: "), y, F.lit(" | "), t, F.lit("."))
        return F.when(is_long(a), F.concat(head, F.lit(" "), a)).otherwise(head)
    raise ValueError(f"unknown text variant {variant!r}")


TEXT_VARIANTS = ["title", "titabs", "titleabs", "venue_title", "venue_titabs", "venue_year"]


def author_count(authors: Column) -> Column:
    """0 for an empty author list, else commas plus one."""
    a = F.coalesce(authors, F.lit(""))
    return F.when(a == "", 0).otherwise(F.length(a) - F.length(F.replace(a, F.lit(","), F.lit(""))) + 1)


def word_count(text: Column) -> Column:
    """Number of white-space separated words."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != ""))


def keyword_flags(title: Column) -> list[Column]:
    t = F.lower(F.coalesce(title, F.lit("")))
    return [t.contains(sub).cast("int").alias(name) for name, sub in KEYWORDS]


def word_tokens(text: Column) -> Column:
    """Words of the word analyzer, lower-cased, in order of appearance."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0)


def _ngrams_of_length(toks: Column, n: int) -> Column:
    size = F.size(toks)
    # sequence(1, 0) counts down, so clamp the range and filter the starts.
    starts = F.filter(F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
                      lambda i: i + F.lit(n - 1) <= size)
    return F.transform(starts, lambda i: F.struct(
        F.array_join(F.slice(toks, i, F.lit(n)), " ").alias("term"), F.lit(n).alias("n")))


def word_ngram_array(text: Column, lo: int, hi: int) -> Column:
    """All word n-grams with lo <= n <= hi as structs (term, n)."""
    toks = word_tokens(text)
    return F.flatten(F.array(*[_ngrams_of_length(toks, n) for n in range(lo, hi + 1)]))


def char_ngram_array(text: Column, lo: int, hi: int) -> Column:
    """Character n-grams within space-padded words of the lower-cased text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))

    def grams(w: Column) -> Column:
        size = F.length(w)
        lengths = F.filter(F.sequence(F.lit(lo), F.lit(hi)), lambda n: n <= size)
        return F.flatten(F.transform(
            lengths,
            lambda n: F.transform(F.sequence(F.lit(1), F.greatest(size - n + 1, F.lit(1))),
                                  lambda s: F.substring(w, s, n))))
    return F.flatten(F.transform(padded, grams))
