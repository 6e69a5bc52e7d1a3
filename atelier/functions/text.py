"""Text normalisation expressions, all as regular expressions on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atelier.functions.lexicons import CONTRACTIONS

URL_PATTERN = r"(https?://|www\.)\S*"
WHITESPACE = r"(?U)\s+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: str | Column = "review_text") -> Column:
    """Lower case, URLs removed, everything outside a-z turned into spaces,
    white space collapsed and trimmed. Applying it twice changes nothing."""
    t = F.lower(_c(col))
    t = F.regexp_replace(t, URL_PATTERN, " ")
    t = F.regexp_replace(t, "[^a-z]", " ")
    t = F.regexp_replace(t, " +", " ")
    return F.trim(t)


def expand_contractions(col: str | Column) -> Column:
    """Lower case with short forms written out: "don't" becomes "do not"."""
    t = F.regexp_replace(F.lower(_c(col)), "[’`]", "'")
    for short, full in CONTRACTIONS.items():
        t = F.regexp_replace(t, short, full)
    return t


def words(col:str | Column = "review_text") -> Column:
    """Pieces of the text split on white space, empty pieces dropped; null → []."""
    t = F.coalesce(_c(col), F.lit(""))
    return F.filter(F.split(t, WHITESPACE), lambda w: w != "")


def tokens(col: str | Column) -> Column:
    """Space-separated tokens of already cleaned text; '' → []."""
    return F.filter(F.split(F.coalesce(_c(col), F.lit("")), " "), lambda w: w != "")
