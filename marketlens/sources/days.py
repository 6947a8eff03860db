"""A Parquet table kept by day, of which single days can be rewritten.

Every rewrite lands in a folder of its own; a small list of days then names the
folder that counts for each. Readers see a rewrite all at once or not at all, a run
that breaks off leaves only files that nothing names, and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.tables import DAY, conform, path_exists

VERSIONS = "dt date, version long, folder string"


class DayTable:
    """Rows of ``schema``, each stored under the day of its column ``by_day``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by_day: str):
        self.spark, self.path, self.schema, self.by_day = spark, path.rstrip("/"), schema, by_day

    def started(self) -> bool:
        """Whether anything was ever stored."""
        return path_exists(self.spark, f"{self.path}/versions")

    def versions(self) -> DataFrame:
        """One row per day: the version and folder that count; no folder for a day emptied since."""
        if not self.started():
            return self.spark.createDataFrame([], VERSIONS)
        return (self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")
                .groupBy("dt").agg(F.max(F.struct("version", "folder")).alias("_v")).select("dt", "_v.*"))

    def read(self, days: Column | None = None) -> DataFrame:
        """The rows with their day ``dt`` first; with ``days``, a condition on dt, only files of those days are read."""
        stored = self.versions().where("folder is not null")
        # One short row per day that is read.
        folders = [f"{r['folder']}/{DAY}={r['dt'] or '__HIVE_DEFAULT_PARTITION__'}"
                   for r in (stored if days is None else stored.where(days)).collect()]
        schema = T.StructType([T.StructField(DAY, T.DateType()), *self.schema.fields])
        if not folders:
            return self.spark.createDataFrame([], schema)
        data = f"{self.path}/data"
        return conform(self.spark.read.schema(schema).option("basePath", data)
                       .parquet(*[f"{data}/{f}" for f in folders]), schema)

    def replace(self, days: DataFrame | None, rows: DataFrame) -> int:
        """Make ``rows`` the whole contents of ``days`` (dt; None: the days of the rows); other days stay untouched.

        Returns how many days were rewritten. Every row must belong to one of them."""
        before = self.versions()
        version = (before.agg(F.max("version")).first()[0] or 0) + 1
        folder = f"run={version}-{uuid.uuid4().hex[:12]}"
        dated = conform(rows, self.schema).withColumn(DAY, F.to_date(self.by_day))
        dated.hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{self.path}/data/{folder}")
        filled = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(DAY, T.DateType())])) \
            .parquet(f"{self.path}/data/{folder}").select(DAY).distinct().withColumn("folder", F.lit(folder))
        days = filled if days is None else days
        listed = (days.select(DAY).distinct().join(filled.withColumnRenamed(DAY, "_dt"), F.col(DAY).eqNullSafe(F.col("_dt")), "left")
                  .select(DAY, F.lit(version).cast("long").alias("version"), "folder").coalesce(1))
        listed.write.mode("append").parquet(f"{self.path}/versions")
        return self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions").where(F.col("version") == version).count()
