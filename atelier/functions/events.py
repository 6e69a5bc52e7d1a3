"""Event-type vocabulary.

The click-stream mixes current and legacy spellings (``cart``/``buy``) and
case variants. Types are compared trimmed and lower-cased, and each funnel
stage is a list of accepted spellings so callers can pass their own mapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Funnel stages and the event types that count for each.
DEFAULT_STAGES: dict[str, list[str]] = {
    "view": ["view"],
    "click": ["click"],
    "wishlist": ["wishlist"],
    "cart": ["add_to_cart", "cart"],
    "purchase": ["purchase", "buy"],
}


def norm_type(col: str | Column = "event_type") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_stage(stage: str, stages: dict[str, list[str]] | None = None,
             col: str | Column = "etype") -> Column:
    """True where the (already normalised) type column belongs to ``stage``."""
    stages = stages or DEFAULT_STAGES
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(stages[stage])


def count_stage(stage: str, stages: dict[str, list[str]] | None = None,
                col: str | Column = "etype") -> Column:
    return F.count_if(F.coalesce(is_stage(stage, stages, col), F.lit(False)))
