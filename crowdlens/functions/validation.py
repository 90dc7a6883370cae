"""Range rules for crowd sensor readings, with the reason a reading fails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Documented units and inclusive ranges of the reading columns, checked in
# this order; the first failing rule names the reason.
RULES = (
    ("missing_match", "match_id", None, None),
    ("bad_tickets", "tickets_sold_pct", 0.0, 1.0),
    ("bad_pressure", "crowd_pressure", 0.0, 1.0),
    ("bad_weather", "weather_risk", 0.0, 10.0),
)
REASONS = tuple(rule[0] for rule in RULES)


def _fails(column: str, low: float | None, high: float | None) -> Column:
    c = F.col(column)
    if low is None:
        return c.isNull()
    return c.isNull() | F.isnan(c) | (c < F.lit(low)) | (c > F.lit(high))


def failure_reason() -> Column:
    """The first rule a reading fails, or null for a valid reading."""
    expr = None
    for reason, column, low, high in RULES:
        cond = _fails(column, low, high)
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def is_invalid() -> Column:
    return failure_reason().isNotNull()
