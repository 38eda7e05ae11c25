"""Country tagging and the whole-term track filter.

A label matches a post when one of its keywords is a case-insensitive
substring of the post's text, or of its hashtags joined with ','. There are no
word boundaries, so a keyword containing another label's keyword tags both.

The dictionary is a small fixed table. It is compiled into one ``contains``
test per keyword, evaluated inside whole-stage codegen with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold, joined_hashtags
from .dictionary import Dictionary, load_dictionary

_TEXT = "__fold_text"
_TAGS = "__fold_tags"


def _label_condition(keywords: tuple[str, ...], text: Column, tags: Column) -> Column | None:
    tests = [text.contains(F.lit(k)) | tags.contains(F.lit(k)) for k in keywords]
    if not tests:
        return None
    while len(tests) > 1:  # in pairs, so that the expression stays shallow
        tests = [reduce(lambda a, b: a | b, tests[i:i + 2]) for i in range(0, len(tests), 2)]
    return tests[0]


def countries_expr(d: Dictionary, text: Column, tags: Column) -> Column:
    """Sorted distinct labels matched by folded ``text``/``tags``; empty array when none."""
    whens = []
    for label, kws in d.keywords:
        cond = _label_condition(kws, text, tags)
        if cond is not None:
            whens.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(label)))
    if not whens:
        return F.array().cast("array<string>")
    # Unmatched labels are NULL entries; array_except drops them (and keeps
    # the sorted label order) without a lambda, so it stays in generated code.
    return F.array_except(F.array(*whens), F.array(F.lit(None).cast("string")))


def with_countries(statuses: DataFrame, keywords: DataFrame, out: str = "countries",
                   text_col: str = "text", hashtags_col: str = "hashtags") -> DataFrame:
    """Add ``out``: the sorted distinct labels a row matches, an empty array when none."""
    d = load_dictionary(keywords)
    # Fold once into helper columns; the per-keyword tests then read them
    # (the optimizer keeps the fold in its own projection because it is
    # referenced many times).
    folded = statuses.withColumn(_TEXT, fold(F.col(text_col))) \
        .withColumn(_TAGS, fold(joined_hashtags(F.col(hashtags_col))))
    return folded.withColumn(out, countries_expr(d, F.col(_TEXT), F.col(_TAGS))).drop(_TEXT, _TAGS)


def empty_to_null(arr: Column) -> Column:
    """An empty array becomes NULL; a non-empty one is kept."""
    return F.when(F.size(arr) > 0, arr)


def tag_countries(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """One row per post: status_id and its matched labels (NULL when none).

    A retweet is tagged on its own text and hashtags.
    """
    tagged = with_countries(statuses.select("status_id", "text", "hashtags"), keywords)
    return tagged.select("status_id", empty_to_null(F.col("countries")).alias("countries"))


# Separators for whole-term matching: anything that is not a Unicode letter or
# decimal digit. Underscore is a separator too.
_NON_TERM = r"[^\p{L}\p{Nd}]+"


def track_filter(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Keep posts that carry a dictionary keyword as a whole term.

    Terms are maximal runs of letters and digits in the text, plus every
    hashtag taken whole; a term equal to a keyword ignoring case admits the
    post. The keywords are compiled into an ``arrays_overlap`` literal.
    """
    # Split first: folding may turn a mark between terms into a letter.
    text_terms = F.transform(F.split(F.coalesce(F.col("text"), F.lit("")), _NON_TERM), lambda t: fold(t))
    tag_terms = F.transform(F.coalesce(F.col("hashtags"), F.array().cast("array<string>")),
                            lambda h: fold(h))
    terms = F.concat(text_terms, tag_terms)
    d = load_dictionary(keywords)
    kws = d.folded_keywords()
    if not kws:
        return statuses.limit(0)
    lit_arr = F.array(*[F.lit(k) for k in kws])
    return statuses.where(F.coalesce(F.arrays_overlap(terms, lit_arr), F.lit(False)))


# DuckDB statements stating what tagging computes, used as independent checks.
# FOLD_SQL folds case the way the matcher does for the characters that occur
# in practice (dotted capital I and dotless small i fold to i).
FOLD_SQL = "lower(replace(replace({x}, 'İ', 'i'), 'ı', 'i'))"

KEYWORDS_CTE_SQL = (
    "kw AS (SELECT DISTINCT country, " + FOLD_SQL.format(x="keyword") + " AS k "
    "FROM country_keywords WHERE keyword IS NOT NULL AND keyword <> '' AND country IS NOT NULL)")

TAG_COUNTRIES_SQL = (
    "WITH s AS (SELECT row_number() OVER () AS rid, status_id, "
    + FOLD_SQL.format(x="text") + " AS t, "
    + FOLD_SQL.format(x="array_to_string(hashtags, ',')") + " AS h FROM statuses), "
    + KEYWORDS_CTE_SQL + ", "
    "m AS (SELECT s.rid, list_sort(list_distinct(list(kw.country))) AS countries "
    "FROM s JOIN kw ON contains(s.t, kw.k) OR contains(s.h, kw.k) GROUP BY s.rid) "
    "SELECT s.status_id, m.countries FROM s LEFT JOIN m USING (rid)")

TRACK_FILTER_SQL = (
    "WITH " + KEYWORDS_CTE_SQL + ", ks AS (SELECT list(DISTINCT k) AS ks FROM kw) "
    "SELECT status_id, created_at AT TIME ZONE 'UTC' AS created_at, text, hashtags, user_name, "
    "favorite_count, retweet_count, is_favorited, is_retweeted, retweeted_status "
    "FROM statuses, ks WHERE coalesce(list_has_any(list_concat("
    "coalesce(regexp_split_to_array(" + FOLD_SQL.format(x="text") + ", '[^\\p{L}\\p{N}]+'), []), "
    "coalesce(list_transform(hashtags, lambda x: " + FOLD_SQL.format(x="x") + "), [])), ks.ks), false)")
