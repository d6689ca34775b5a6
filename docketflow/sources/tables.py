"""Reading and writing the stored tables and landed inputs with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow import schemas

# Stored tables partitioned by lane on disk, so lane filters prune whole folders.
LANE_PARTITIONED = {"videos": ["state", "source"], "job_runs": ["state", "source"]}
EXACT_SUFFIX = "_exact"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from a folder holding `{name}.parquet`, with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def _lane_schema(name: str) -> T.StructType:
    """Schema of a lane-partitioned table on disk: exact lane copies inside the files."""
    schema = schemas.TABLES[name]
    fields = list(schema.fields) + [
        T.StructField(f"{c}{EXACT_SUFFIX}", T.StringType(), True) for c in LANE_PARTITIONED[name]
    ]
    return T.StructType(fields)


def write_rows(df: DataFrame, path: str, name: str) -> None:
    """Write rows of a stored table's schema as plain Parquet (for intermediate, small outputs).

    Like `write_stored`, it refuses to write over an existing path.
    """
    schema = schemas.TABLES[name]
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(path)


def read_rows(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read rows written by `write_rows` with their declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def read_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table written by `write_stored` with its declared schema and column order.

    Lane folders give partition pruning; the exact lane values kept inside the files
    restore values that folder names cannot carry (empty strings, for one).
    """
    schema = schemas.TABLES[name]
    if name not in LANE_PARTITIONED:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    df = spark.read.schema(_lane_schema(name)).parquet(path)
    for c in LANE_PARTITIONED[name]:
        df = df.withColumn(c, F.col(f"{c}{EXACT_SUFFIX}"))
    return df.select(*schema.fieldNames())


def write_stored(df: DataFrame, path: str, name: str, mode: str = "errorifexists") -> None:
    """Write a stored table with its declared columns; lane-partitioned tables by state and source.

    Rows are range-partitioned on (lane, id) before the write: a small lane lands in
    one task and one file, while a lane holding a large share of the rows is split
    over many tasks by sampled id bounds. Files stay close to tasks + lanes. By default
    an existing path is an error: next versions go to new paths.
    """
    schema = schemas.TABLES[name]
    out = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    parts = LANE_PARTITIONED.get(name)
    if not parts:
        out.write.mode(mode).parquet(path)
        return
    for c in parts:
        out = out.withColumn(f"{c}{EXACT_SUFFIX}", F.col(c))
    out = out.repartitionByRange(*[F.col(c) for c in parts], F.col("id"))
    out.write.mode(mode).partitionBy(*parts).parquet(path)


def distinct_videos(videos: DataFrame, *columns: str) -> DataFrame:
    """The catalog with exact copies counted once.

    With `columns`, only `id` and those columns are kept before the copies are
    removed, so the hash aggregation shuffles narrow rows; copies are whole-row
    equal, so this is the same as removing them first. Filters on row values may be
    applied before this, for the same reason.
    """
    if columns:
        return videos.select(*dict.fromkeys(["id", *columns])).distinct()
    return videos.distinct()


class Tables:
    """Lazy access to the tables of one folder, each read with its fixed schema."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
