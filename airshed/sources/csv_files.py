"""Read and write CSV files with headers, using options that round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIME_ORDER = ("timestamp", "city")

# Escape quotes by doubling, preserve whitespace, write nulls as empty fields and use microsecond UTC timestamps.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}


def write_csv(df: DataFrame, path: str, order: Sequence[str] = TIME_ORDER) -> None:
    """Write CSV files with headers to a new folder, globally sorted by ``order`` when read in filename order."""
    df.orderBy(*order).write.options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read files written by :func:`write_csv`, failing if a header or value does not match the schema."""
    # Use a null sentinel that never occurs, so only unquoted empty fields are null and "" stays an empty string.
    strict_options = {
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "multiLine": "true",
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS, **strict_options).csv(paths)
