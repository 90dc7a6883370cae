"""The business risk formula as parameterised column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phase importance: the match phases the business rates, most important first.
# Any other value, a different case or a null gets DEFAULT_IMPORTANCE.
PHASE_IMPORTANCE = (("Final", 1.0), ("Semi", 0.8), ("Quarter", 0.6))
DEFAULT_IMPORTANCE = 0.4
RECOGNISED_PHASES = ("Group", "Quarter", "Semi", "Final")

# A reading of a match without a rivalry rating counts as the mildest rivalry.
DEFAULT_RIVALRY = 1

LEVELS = ("Low", "Medium", "High")
LEVEL_RANK = {"Low": 0, "Medium": 1, "High": 2}

FEATURES = ("tickets_sold_pct", "crowd_pressure", "weather_risk",
            "rivalry_score", "importance_score")


@dataclass(frozen=True)
class RiskProfile:
    """Weights, normalising scales and level bands of a risk policy.

    score = tickets*w0 + pressure*w1 + (weather/weather_scale)*w2
            + (rivalry/rivalry_scale)*w3 + importance*w4,
    added in that order in doubles and rounded half up to ``digits``.
    """

    tickets: float = 0.3
    pressure: float = 0.2
    weather: float = 0.1
    rivalry: float = 0.2
    importance: float = 0.2
    weather_scale: float = 10.0
    rivalry_scale: float = 5.0
    low_below: float = 0.4
    medium_below: float = 0.7
    digits: int = 2


# The gold table's default policy.
GOLD_PROFILE = RiskProfile()

# A storm policy that weighs weather more and rivalry less, with wider bands.
STORM_PROFILE = RiskProfile(tickets=0.25, pressure=0.20, weather=0.25, rivalry=0.15,
                            importance=0.15, low_below=0.45, medium_below=0.75)


def importance_score(phase: Column | str = "phase") -> Column:
    """Importance of a match phase; exact, case-sensitive comparison."""
    phase = F.col(phase) if isinstance(phase, str) else phase
    expr = None
    for name, value in PHASE_IMPORTANCE:
        cond = phase == F.lit(name)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(DEFAULT_IMPORTANCE))


def rivalry_or_default(score: Column | str = "rivalry_score") -> Column:
    score = F.col(score) if isinstance(score, str) else score
    return F.coalesce(score, F.lit(DEFAULT_RIVALRY).cast("bigint"))


def risk_score(profile: RiskProfile = GOLD_PROFILE) -> Column:
    """Weighted score of the five factors, rounded half up.

    Null when any factor is null, NaN when any is NaN; nothing is clamped.
    Spark rounds a double through its shortest decimal form, so 0.285 -> 0.29.
    """
    raw = (F.col("tickets_sold_pct") * F.lit(profile.tickets)
           + F.col("crowd_pressure") * F.lit(profile.pressure)
           + (F.col("weather_risk") / F.lit(profile.weather_scale)) * F.lit(profile.weather)
           + (F.col("rivalry_score") / F.lit(profile.rivalry_scale)) * F.lit(profile.rivalry)
           + F.col("importance_score") * F.lit(profile.importance))
    return F.round(raw, profile.digits)


def risk_level(score: Column | str = "risk_score",
               profile: RiskProfile = GOLD_PROFILE) -> Column:
    """Band a rounded score: Low, Medium, else High (null and NaN are High)."""
    score = F.col(score) if isinstance(score, str) else score
    return (F.when(score < F.lit(profile.low_below), F.lit("Low"))
            .when(score < F.lit(profile.medium_below), F.lit("Medium"))
            .otherwise(F.lit("High")))


def level_rank(level: Column | str = "risk_level") -> Column:
    """Low 0, Medium 1, High 2, for ordering levels by severity."""
    level = F.col(level) if isinstance(level, str) else level
    return (F.when(level == "Low", 0).when(level == "Medium", 1)
            .when(level == "High", 2))


def is_usable(col: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNotNull() & ~F.isnan(col)


def features_usable() -> Column:
    """True when all five model features are neither null nor NaN."""
    cond = None
    for name in FEATURES:
        c = F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double"))
        cond = c if cond is None else cond & c
    return cond


def usable_or_null(col: Column | str) -> Column:
    """The value when it is neither null nor NaN, else null (for aggregates)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(col), col)
