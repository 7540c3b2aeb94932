"""Row-level derived measures. Null inputs produce null."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

RatioGuard = Literal["zero", "unit", "epsilon"]

RATIO_EPSILON = 0.001


def pm_ratio(pm25: Column, pm10: Column, guard: RatioGuard = "zero") -> Column:
    """Compute the ratio of PM2.5 to PM10 using one of three division-by-zero guards.

    ``zero`` returns 0 unless PM10 is positive (live ingest). ``unit`` replaces a zero PM10 with 1 (backfills and
    history). ``epsilon`` adds 0.001 to PM10.
    """
    if guard == "zero":
        return when(pm10 > 0, pm25 / pm10).when(
            pm25.isNotNull() & pm10.isNotNull(), 0.0
        )
    if guard == "unit":
        return pm25 / when(pm10 == 0, 1.0).otherwise(pm10)
    if guard == "epsilon":
        return try_divide(pm25, pm10 + RATIO_EPSILON)
    raise ValueError(f"unknown ratio guard {guard!r}")


def temp_humidity(
    temperature: Column, humidity: Column, divisor: float = 1.0
) -> Column:
    """Multiply temperature by humidity. A divisor of 100 converts humidity from a percentage to a fraction."""
    return temperature * humidity / divisor


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change, or null if the previous value is zero."""
    return (try_divide(current, previous) - 1) * 100


def safe_percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change, or 0 if the previous value is zero."""
    change = current - previous
    return when(
        change.isNotNull(), coalesce(try_divide(100 * change, previous), lit(0.0))
    )
