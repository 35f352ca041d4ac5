"""Text Column functions: normalisation, keyword categories and word features.

All are native expressions (regular expressions, ``split``, ``reverse``), so
they run inside whole-stage code generation on full texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any white space: ASCII controls matched by \s, the information separators,
# NEL, and the Unicode separators.
WHITESPACE = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}\x{FEFF}]"

# Job-title categories of the salary study, in rule order; the first rule with
# a keyword occurring as a substring of the lower-cased title wins.
JOB_TITLE_RULES: list[tuple[str, list[str]]] = [
    ("Executive", ["chief", "ceo", "cto", "cfo"]),
    ("Director", ["director", "vp"]),
    ("Manager", ["manager"]),
    ("Senior_Individual", ["senior", "principal"]),
    ("Junior_Individual", ["junior"]),
    ("Engineering", ["engineer", "developer", "software", "architect"]),
    ("Data", ["data", "scientist", "analyst"]),
    ("Sales_Marketing", ["sales", "marketing", "business development"]),
    ("Finance_HR", ["finance", "financial", "accountant", "hr", "human resources"]),
]
JOB_TITLE_DEFAULT = "Operations_Other"

VOWELS = "aeiou"


def strip_whitespace(c: Column) -> Column:
    """Remove all leading and trailing white space (``trim`` strips only spaces)."""
    return F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def clean_text(c: Column) -> Column:
    """Strip surrounding white space and lower-case; inner spacing is kept."""
    return F.lower(strip_whitespace(c))


def keyword_category(
    c: Column,
    rules: Sequence[tuple[str, Sequence[str]]] = JOB_TITLE_RULES,
    default: str = JOB_TITLE_DEFAULT,
    whole_word: bool = False,
) -> Column:
    """Category of the first rule whose keyword occurs in the lower-cased
    text (as a substring, or as a whole word with ``whole_word``); NULL text
    gives NULL."""
    t = F.lower(c)
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = t.rlike(rf"\b{w}\b") if whole_word else F.contains(t, F.lit(w))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(default))


def words(c: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.filter(F.split(c, f"{WHITESPACE}+"), lambda w: F.length(w) > 0)


def vowel_count(c: Column) -> Column:
    low = F.lower(c)
    return (F.length(low) - F.length(F.regexp_replace(low, f"[{VOWELS}]", ""))).cast("int")


def reversed_words(c: Column) -> Column:
    return F.array_join(F.reverse(words(c)), " ")


def is_palindrome(c: Column) -> Column:
    squeezed = F.regexp_replace(F.lower(c), f"{WHITESPACE}+", "")
    return squeezed == F.reverse(squeezed)
