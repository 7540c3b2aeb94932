"""Strict parsers that return null instead of raising on malformed input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    inline,
    lit,
    struct,
    substr,
    substring,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
)

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_LOCAL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_MINUTE_PREFIX_LENGTH = len("2025-01-31T23:59")

# Range of epoch seconds covering the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
_MAX_OFFSET_SECONDS = 2**31


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Predicate pushdown inlines a regular column's expression into every filter. That repeats the parsing and can
    make the generated code too large for the JVM to compile. Using a generator blocks the pushdown.
    """
    return df.select("*", inline(array(struct_col)))


def with_parsed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive expressions as named columns, evaluated once per row. See :func:`with_struct_fields`."""
    return with_struct_fields(
        df, struct(*(column.alias(name) for name, column in columns.items()))
    )


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass filters such as ``aqi > 0``."""
    return expr(f"nanvl(`{column}`, NULL)")


def parse_finite_number(text: Column) -> Column:
    """Parse a decimal string as a double. Returns null for empty or non-numeric strings, NaN and infinities."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_json_number(value: Column) -> Column:
    """Convert a JSON variant to a double. Returns null for strings, booleans, arrays, objects and null."""
    return to_json(value).try_cast("double")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Returns null outside the years 1 to 9999."""
    return timestamp_seconds(when(seconds.between(*_EPOCH_RANGE), seconds))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. Seconds, fractional seconds and offset are optional; the default zone is UTC."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), _cast_as_utc(text))


def parse_local_timestamp(text: Column, utc_offset_seconds: Column) -> Column:
    """Parse a local time such as ``2025-02-27T08:15``. A null offset means UTC; an out-of-range offset returns null."""
    local_timestamp = when(text.rlike(_LOCAL_TIMESTAMP_PATTERN), _cast_as_utc(text))
    offset = coalesce(utc_offset_seconds, lit(0))
    return timestamp_seconds(
        unix_seconds(local_timestamp)
        - when(F.abs(offset) <= _MAX_OFFSET_SECONDS, offset)
    )


def _cast_as_utc(text: Column) -> Column:
    """Cast to timestamp, filling in missing seconds and zone so the cast doesn't fail or use the session time zone."""
    suffix = substr(text, lit(_MINUTE_PREFIX_LENGTH + 1))
    seconds = when(suffix.startswith(":"), "").otherwise(":00")
    zone = when(
        suffix.contains("Z") | suffix.contains("+") | suffix.contains("-"), ""
    ).otherwise("Z")
    return concat(
        substring(text, 1, _MINUTE_PREFIX_LENGTH), seconds, suffix, zone
    ).try_cast("timestamp")
