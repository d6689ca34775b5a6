"""Files that tasks write and read themselves, on any file system the cluster shares.

A location is what Spark also takes: ``file:/...``, ``hdfs://...``, ``s3a://...`` and so on. Tasks
would take a plain path for their own disk, so jobs add the scheme first (`session.qualified`). Tasks write each file once, under a name that no other attempt
uses, and readers open only the files that a finished job's rows name. A lost executor
or a repeated task therefore leaves an unnamed file at worst, never a wrong one.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.session import fresh_dir, qualified


def resolve(location: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a location, and the path within it."""
    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):/", location)
    if scheme is None:
        return pafs.LocalFileSystem(), location
    if scheme[1] == "file":
        return pafs.LocalFileSystem(), re.sub(r"^file:/+", "/", location)
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", location))


def open_new(location: str) -> pa.NativeFile:
    """A new file to write, with its folders; replaces nothing that another attempt reads."""
    fs, path = resolve(location)
    fs.create_dir(posixpath.dirname(path), recursive=True)
    return fs.open_output_stream(path, compression=None)


def open_file(location: str) -> pa.NativeFile:
    """A seekable file: mapped into memory where it lies on this machine's file tree, else read by range."""
    fs, path = resolve(location)
    if isinstance(fs, pafs.LocalFileSystem) and fs.get_file_info(path).size:
        return pa.memory_map(path)
    return fs.open_input_file(path)


def is_written(spark: SparkSession, location: str) -> bool:
    """Whether a job has finished writing a table there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location, "_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


LISTED = "path string, length long, folder boolean"
LISTED_TOGETHER = 10_000


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies directly in each folder."""
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            fs, path = resolve(folder)
            found = fs.get_file_info(pafs.FileSelector(path))
            for at in range(0, len(found), LISTED_TOGETHER):
                part = found[at : at + LISTED_TOGETHER]
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{folder}/{x.base_name}" for x in part], pa.string()),
                    pa.array([x.size or 0 for x in part], pa.int64()),
                    pa.array([x.type == pafs.FileType.Directory for x in part], pa.bool_()),
                ], ["path", "length", "folder"])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """All files below a folder at any depth, as (path, length), with paths relative to the folder.

    Tasks list the folders of one level at a time, so neither the names nor the folders pass through the driver.
    """
    root = qualified(spark, root)
    folders, levels = spark.createDataFrame([(root,)], "path string"), []
    while True:
        level = written(folders.repartition("path").mapInArrow(_list_folders, LISTED), "listing")
        levels.append(level.filter("NOT folder").select(F.substring("path", len(root) + 2, 1 << 30).alias("path"), "length"))
        folders = level.filter("folder").select("path")
        if folders.isEmpty():
            break
    files = levels[0]
    for level in levels[1:]:
        files = files.unionByName(level)
    return files


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows from a new Parquet table in the shared working folder.

    This ends the lineage (nothing before it runs again), survives lost executors, and
    tells the planner the real size, so that later joins broadcast it only if it is small.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_few(df: DataFrame, rows: int) -> DataFrame:
    """Marks a written table for broadcast if it is counted to hold at most ``rows`` rows; else the planner decides."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
