"""Text standardisation: trimming, title case, flag decoding, age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts after any character that is not a letter, digit or apostrophe.
_WORD_BREAK = r"([^\p{L}\p{N}' ])"
# Spark's initcap only starts words after a space, so a space is inserted after
# every other word-breaking character and removed afterwards. The leading
# control character makes the inserted pair unambiguous: an original
# "\u0001 " gains a second marker and comes back unchanged.
_MARK = "\u0001 "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding spaces (not tabs); empty text becomes null."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def title_case(c: Column | str) -> Column:
    """Lower-case, then upper-case the first letter of every word.

    ``OPD`` gives ``Opd``, ``NO-SHOW`` gives ``No-Show`` and ``parkinson's``
    gives ``Parkinson's``.
    """
    marked = F.regexp_replace(F.lower(_col(c)), _WORD_BREAK, "$1" + _MARK)
    return F.regexp_replace(F.initcap(marked), _MARK, "")


def flag(c: Column | str, word: str) -> Column:
    """True when the upper-cased text equals ``word``; false otherwise, null too."""
    return F.coalesce(F.upper(_col(c)) == F.lit(word), F.lit(False))


# Age bands: upper bounds (exclusive) and labels; anything else, null included,
# is Elderly.
AGE_BANDS = [(18, "Pediatric"), (40, "Young Adult"), (60, "Middle Aged"), (80, "Senior")]


def age_band(age: Column | str) -> Column:
    """Band an age in years; a null age falls through to ``Elderly``."""
    a = _col(age)
    expr = None
    for bound, label in AGE_BANDS:
        expr = F.when(a < bound, F.lit(label)) if expr is None else expr.when(a < bound, F.lit(label))
    return expr.otherwise(F.lit("Elderly"))
