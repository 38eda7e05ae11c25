"""Case folding for keyword matching.

Two characters match when they are equal, equal after simple upper-casing, or
equal after simple lower-casing (so the dotted capital I and the dotless small
i both match ``i``). Spark's ``lower`` applies the full lower-case mapping,
which turns the dotted capital I into two characters and leaves characters
such as the dotless i alone. We therefore translate every character whose
simple upper-then-lower form differs from its plain lower form, then lower,
then translate again (for context-dependent lower forms such as the final
sigma). Everything stays a JVM-side expression inside whole-stage codegen.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dotted capital I lower-cases to "i" plus a combining dot under the full
# mapping; its simple lower-case form is plain "i".
_SPECIAL = {"İ": "i"}


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: characters whose simple
    upper-then-lower form differs from their lower form, derived by rule from
    Python's Unicode tables over the Basic Multilingual Plane."""
    src, dst = [], []
    for cp in range(0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if ch in _SPECIAL:
            src.append(ch)
            dst.append(_SPECIAL[ch])
            continue
        up = ch.upper()
        low = ch.lower()
        if len(up) != 1 or len(low) != 1:
            continue
        folded = up.lower()
        if len(folded) == 1 and folded != low:
            src.append(ch)
            dst.append(folded)
    return "".join(src), "".join(dst)


def fold_py(s: str | None) -> str | None:
    """Python twin of :func:`fold` for dictionary keywords."""
    if s is None:
        return None
    src, dst = fold_table()
    table = str.maketrans(src, dst)
    return s.translate(table).lower().translate(table)


def fold(col: Column) -> Column:
    """Case-fold a string column for case-insensitive substring matching.

    Pure-ASCII values (as many characters as bytes) take Spark's fast ASCII
    lower-casing; only the others pay for the two translations.
    """
    src, dst = fold_table()
    full = F.translate(F.lower(F.translate(col, src, dst)), src, dst)
    return F.when(F.length(col) == F.octet_length(col), F.lower(col)).otherwise(full)


def joined_hashtags(hashtags: Column) -> Column:
    """Hashtag texts joined with ',' in list order (NULL list gives NULL)."""
    return F.when(hashtags.isNotNull(), F.concat_ws(",", hashtags))

