"""Session settings and the shared working folder used by jobs that write outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Default clock of every job: jobs never read the wall clock, they take `as_of`.
DEFAULT_AS_OF = "2027-01-01 00:00:00"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Catalog rows and page texts grow several times over when a task sorts them, so small partitions are merged up to
    # this size only; what a task holds then doesn't grow with the tables.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # JSON objects may repeat a key; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, turn on adaptive execution and ship this package to Python workers."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Add this package to the context's Python files once, so Pandas and Arrow functions import on executors."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="docketflow-pkg-"), "docketflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def qualified(spark: SparkSession, location: str) -> str:
    """A location with its scheme: a plain path lies on the cluster's default file system, for Spark and for tasks."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, with its scheme.

    Outputs that must survive executor loss (claims, copy outcomes, provider
    replies, stream progress) are written below it. Only a local-mode session
    without the setting gets a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="docketflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return qualified(spark, root)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the working root for one run of one job."""
    return f"{work_root(spark)}/docketflow/{name}-{uuid.uuid4().hex}"
