"""Expressions for the 1-5 AQI, the 0-500 EPA display scale, health categories and alert tiers.

EPA values are interpolated from the 1-5 AQI, not computed from concentrations with the regulatory formula.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, element_at, isnan, lit, when

INDEX_RANGE = (1.0, 5.0)

# Inclusive upper PM2.5 bounds (µg/m³) for AQI levels 1 to 4; anything above is level 5.
PM25_BAND_BOUNDS = (12, 35, 55, 150)

# EPA values for AQI levels 1 to 5, the fallback for any other level, and the slope from level 5 upward.
EPA_POINTS = (25, 75, 125, 175, 250)
EPA_FALLBACK_POINT = 125
EPA_POINTS_PER_STEP = 50

# Alert tiers and the EPA thresholds that must be exceeded to trigger them, most severe first.
ALERT_TIERS = (("hazardous", 300), ("very_unhealthy", 200), ("unhealthy", 150))


class Category(NamedTuple):
    """Display attributes of a health category on the EPA scale."""

    category: str
    emoji: str
    color: str
    health_message: str


# Inclusive upper EPA bounds for the first five health categories, followed by all six categories in order.
CATEGORY_BOUNDS = (50, 100, 150, 200, 300)
CATEGORIES = (
    Category(
        "Good", "🟢", "#00e400", "The air is clean; no precautions are needed outside."
    ),
    Category(
        "Moderate",
        "🟡",
        "#ffff00",
        "If pollution bothers you, keep hard exercise outside short.",
    ),
    Category(
        "Unhealthy for Sensitive Groups",
        "🟠",
        "#ff7e00",
        "Children, older people and those with heart or lung conditions may notice symptoms.",
    ),
    Category(
        "Unhealthy",
        "🔴",
        "#ff0000",
        "Anyone may notice symptoms; people at risk should stay in.",
    ),
    Category(
        "Very Unhealthy",
        "🟣",
        "#8f3f97",
        "Nobody should work or exercise outside for long.",
    ),
    Category(
        "Hazardous",
        "🟤",
        "#7e0023",
        "The air is dangerous for all; stay inside with windows shut.",
    ),
)


def has_pollution_data(aqi_col: str = "aqi") -> Column:
    """Check whether a row has pollution data. An AQI of 0 marks a placeholder; null and NaN count as missing."""
    return (col(aqi_col) > 0) & ~isnan(aqi_col)


def pm25_band(concentration: Column) -> Column:
    """Map a PM2.5 concentration to an AQI level from 1 to 5."""
    return _bucket_by_upper_bound(
        concentration, PM25_BAND_BOUNDS, (1.0, 2.0, 3.0, 4.0, 5.0)
    )


def clamp_index(aqi: Column) -> Column:
    """Clamp the AQI to the range 1 to 5, preserving nulls."""
    low, high = INDEX_RANGE
    return when(aqi < low, low).when(aqi > high, high).otherwise(aqi)


def index_to_epa(aqi: Column, rounded: bool = True) -> Column:
    """Linearly interpolate the AQI onto the EPA scale. By default, rounds half to even to 1 decimal place."""
    fraction = aqi % 1
    level = aqi - fraction
    base = _lookup_epa_point(level)
    slope = when(
        level < len(EPA_POINTS), _lookup_epa_point(level + 1) - base
    ).otherwise(EPA_POINTS_PER_STEP)
    value = base + fraction * slope
    return bround(value, 1) if rounded else value


def to_epa_scale(aqi: Column, rounded: bool = True) -> Column:
    """Convert an AQI to the EPA scale. Values above 5 are assumed to be on that scale already."""
    return when(aqi <= INDEX_RANGE[1], index_to_epa(aqi, rounded)).otherwise(aqi)


def category_label(epa: Column, field: str = "category") -> Column:
    """Return the given field of the :class:`Category` for an EPA value."""
    return _bucket_by_upper_bound(
        epa, CATEGORY_BOUNDS, [getattr(category, field) for category in CATEGORIES]
    )


def category_columns(epa: Column) -> dict[str, Column]:
    """Return the category name, emoji, color and health message columns for an EPA value."""
    return {field: category_label(epa, field) for field in Category._fields}


def alert_tier(epa: Column) -> Column:
    """Return the alert tier for an EPA value, or null if no threshold is exceeded."""
    return coalesce(*(when(epa > threshold, tier) for tier, threshold in ALERT_TIERS))


def _lookup_epa_point(level: Column) -> Column:
    point = element_at(lit(list(EPA_POINTS)), level.try_cast("int"))
    return when(level.between(1, len(EPA_POINTS)), point).otherwise(EPA_FALLBACK_POINT)


def _bucket_by_upper_bound(
    value: Column, bounds: Sequence[float], labels: Sequence[object]
) -> Column:
    """Return the label of the first bucket where ``value <= bound``, or the last label if it exceeds all bounds."""
    case_expr = when(value > bounds[-1], labels[-1])
    for bound, label in zip(bounds, labels):
        case_expr = case_expr.when(value <= bound, label)
    return case_expr
