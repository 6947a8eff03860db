"""Reading the input tables and appending to stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schemas import QUARANTINED_PAGES
from marketlens.session import new_work_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store its address names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds a table: the folder to watch and the file name to take from it.

    A table can be one file among others or a folder of files, of which all count (None)."""
    folder = tables_dir.rstrip("/")
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    store = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(table).isDirectory():
        return f"{folder}/{name}.parquet", None
    return folder, f"{name}.parquet"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the work folder and read back: computed
    once, safe from lost executors, and planned with its real size."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


QUARANTINE = "quarantined_pages"
#: Partition column of tables kept by day.
DAY = "dt"


class ParquetTable:
    """A Parquet table with fixed column types that jobs append to.

    ``path`` is the writable folder that appends land in. An optional read-only
    ``snapshot`` (earlier contents kept elsewhere, e.g. a table delivered as one
    file) is read together with it, so the table is snapshot + appended parts.
    With ``by_day``, the name of a timestamp column, rows are stored in a folder
    for each of its days, and reads that start at a day skip all earlier folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 snapshot: str | None = None, by_day: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.snapshot = snapshot
        self.by_day = by_day

    def _write(self, df: DataFrame, mode: str) -> None:
        rows = conform(df, self.schema)
        if self.by_day:
            # Rows of a day come together first, so that a task writes few files; a
            # day with a large share of the rows is split by size.
            rows = rows.withColumn(DAY, F.to_date(self.by_day)).hint("rebalance", DAY)
            rows.write.mode(mode).partitionBy(DAY).parquet(self.path)
        else:
            rows.write.mode(mode).parquet(self.path)

    def create_if_missing(self) -> "ParquetTable":
        """Create the table, empty and with the fixed types, unless it exists."""
        self._write(self.spark.createDataFrame([], self.schema), "ignore")
        return self

    def read(self, since: Column | None = None) -> DataFrame:
        """The rows; with ``since``, a constant time, a table kept by day leaves out earlier days."""
        day = [T.StructField(DAY, T.DateType())] if self.by_day else []
        rows = self.spark.read.schema(T.StructType(self.schema.fields + day)).parquet(self.path)
        if since is not None and self.by_day:
            rows = rows.where(F.col(DAY) >= F.to_date(since))
        rows = conform(rows, self.schema)
        if self.snapshot:
            earlier = conform(self.spark.read.parquet(self.snapshot), self.schema)
            if since is not None and self.by_day:
                earlier = earlier.where(F.col(self.by_day) >= F.to_date(since).cast("timestamp_ntz"))
            rows = earlier.unionByName(rows)
        return rows

    def append(self, df: DataFrame) -> None:
        """Append rows; never overwrites what is stored."""
        self._write(df, "append")


def quarantine_table(spark: SparkSession) -> ParquetTable:
    """A new table for landed search pages that can't be used."""
    return ParquetTable(spark, new_work_path(spark, QUARANTINE), QUARANTINED_PAGES)
