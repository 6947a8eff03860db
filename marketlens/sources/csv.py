"""CSV sink and source for the news corpus.

Synopses and bodies hold newlines, quotes, commas, backslashes, padding and
empty strings, so the defaults do not round-trip. These options do: quotes are
doubled (RFC 4180), padding is kept on write, multi-line records are read back,
and a null is written as the marker \\N so that an empty string stays distinct
from null. Texts that look like the marker get one more backslash on write and
lose it on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to every text column."""
    return df.select(*[change(df[c]).alias(c) if kind == "string" else df[c] for c, kind in df.dtypes])


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write with a header; fails, leaving the target unchanged, if it exists."""
    escaped = _texts(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    writer = escaped.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV written by write_csv; without a schema every column is a string."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return _texts(reader.csv(path), lambda c: F.when(c.rlike(r"^\\\\+N$"), F.substr(c, F.lit(2))).otherwise(c))
