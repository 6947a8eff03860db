"""Intermediate tables in the shared work folder.

A stage whose result is read more than once is written as Parquet under
``spark.checkpoint.dir``: the files outlive lost executors, and later stages
plan with their real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import new_work_path

#: Splits at ASCII white space (space, tab, line feed, vertical tab, form feed, return).
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the work folder and read it back."""
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
