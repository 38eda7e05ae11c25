"""The country dictionary: (country, keyword) pairs.

The dictionary is a small fixed dimension that callers may replace. Operators
compile it into column expressions (:func:`load_dictionary`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_py

UNION_LABEL = "EU"


@dataclass(frozen=True)
class Dictionary:
    """Labels and case-folded keywords, small enough to compile into a plan."""

    labels: tuple[str, ...]                        # distinct labels, code-point order
    keywords: tuple[tuple[str, tuple[str, ...]], ...]  # (label, folded keywords)

    def folded_keywords(self) -> tuple[str, ...]:
        return tuple(sorted({k for _, ks in self.keywords for k in ks}))


def load_dictionary(keywords: DataFrame) -> Dictionary:
    """Collect the dictionary, a fixed table of a few dozen rows.

    Empty and NULL keywords are dropped (they match nothing); keywords are
    case-folded; a label with no usable keyword still counts as a label.
    """
    rows = keywords.select("country", "keyword").collect()
    by_label: dict[str, set[str]] = {}
    for r in rows:
        if r["country"] is None:
            continue
        ks = by_label.setdefault(r["country"], set())
        k = fold_py(r["keyword"])
        if k:
            ks.add(k)
    labels = tuple(sorted(by_label))
    return Dictionary(labels, tuple((c, tuple(sorted(by_label[c]))) for c in labels))


def keyword_list(keywords: DataFrame) -> DataFrame:
    """Flatten the dictionary into its tracked terms, one row per pair, as stored."""
    return keywords.select("keyword")


def labels(keywords: DataFrame) -> DataFrame:
    """Distinct country labels of the dictionary (the union's label included)."""
    return keywords.where(F.col("country").isNotNull()).select("country").distinct()


def supported_countries(keywords: DataFrame, union_label: str = UNION_LABEL) -> DataFrame:
    """Labels the dashboard charts: every label except the union itself."""
    return labels(keywords).where(F.col("country") != F.lit(union_label))


# DuckDB statements stating what the dictionary queries compute (independent checks).
KEYWORD_LIST_SQL = "SELECT keyword FROM country_keywords"

SUPPORTED_COUNTRIES_SQL = ("SELECT DISTINCT country FROM country_keywords "
                           "WHERE country IS NOT NULL AND country <> 'EU'")
