"""CSV files with a header that survive a round trip unchanged.

Quotes are escaped by doubling them (RFC 4180) rather than with a
backslash, so titles holding quotes and backslashes read back intact;
white space is never trimmed; NULL is written as an unquoted empty field and
an empty string as ``""``, so both read back as they were; fields may span
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Written: NULL is an unquoted empty field, an empty string is "".
_WRITE = {**_COMMON, "nullValue": "", "emptyValue": '""'}
# Read: the parser reports an unquoted empty field as the NULL marker and a
# quoted empty field as the empty value. The marker is a lone NUL character,
# so only a field holding exactly that one character would read as NULL.
_READ = {**_COMMON, "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files under ``path``, replacing earlier files."""
    df.write.mode("overwrite").options(**_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with a declared schema (columns matched by position)."""
    return (spark.read.options(**_READ).option("multiLine", "true").option("mode", "FAILFAST")
            .option("enforceSchema", "true").schema(schema).csv(path))


def read_csv_by_position(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files taking columns by position, whatever the header says."""
    return read_csv(spark, path, schema)


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV files with every column as a string (names from the header)."""
    return spark.read.options(**_READ).option("multiLine", "true").csv(path)
