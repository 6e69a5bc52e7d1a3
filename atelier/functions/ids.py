"""Identifier repair.

Article ids are 10-digit strings with a leading zero; the sales feed loses the
zero on some rows and carries trailing spaces on others. Every join on
articles goes through :func:`canonical_article_id`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_ID_WIDTH = 10


def canonical_article_id(col: str | Column) -> Column:
    """Trim, then left-pad with '0' to 10 characters (longer ids are kept whole)."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(F.length(c) < ARTICLE_ID_WIDTH, F.lpad(c, ARTICLE_ID_WIDTH, "0")).otherwise(c)
