"""Sources of discovered videos beside the landed pages, one for each lane that needs its own.

A lane's source is a Python data source: Spark plans its partitions once and reads them in
parallel, on the executors. A subclass of `LaneSource` says which parts there are (sites, feeds, months) and
yields the videos of one of them; it is registered under its name and then stands for a lane.

    class Feed(LaneSource):
        def parts(self, days): return ["2026", "2027"]
        def videos(self, part, days): yield {"external_id": "a.mp4", "title": "a", ...}

    spark.dataSource.register(Feed)
    jobs.discover_job(spark, tables, adapters={("OH", "house"): "Feed"})
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from docketflow import schemas
from docketflow.functions.text import slug

Lane = tuple[str, str]
VIDEO = ["external_id", "title", "hearing_date", "video_page_url", "original_video_url", "arrival_at"]


class LaneSource(DataSource):
    """Base of a lane's source. Videos are mappings with the names in VIDEO; missing ones are NULL."""

    def parts(self, days: int) -> Iterable[str]:
        """What can be read independently, for a lookback of so many days."""
        return [""]

    def videos(self, part: str, days: int) -> Iterator[dict]:
        """The videos of one part, in the order in which they were found."""
        raise NotImplementedError

    def schema(self) -> str:
        kinds = {f.name: f.dataType.simpleString() for f in schemas.DISCOVERED.fields}
        return ", ".join(f"{name} {kinds[name]}" for name in [*VIDEO, "page", "position"])

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self)


class _Part(InputPartition):
    def __init__(self, number: int, name: str):
        self.number, self.name = number, name


class _Reader(DataSourceReader):
    def __init__(self, source: LaneSource):
        self.source, self.days = source, int(source.options.get("days", "1"))

    def partitions(self) -> list[InputPartition]:
        return [_Part(i, name) for i, name in enumerate(self.source.parts(self.days), start=1)]

    def read(self, partition: _Part) -> Iterator[tuple]:
        for position, video in enumerate(self.source.videos(partition.name, self.days), start=1):
            yield (*(video.get(name) for name in VIDEO), partition.number, position)


def read_lane(spark: SparkSession, lane: Lane, name: str, days: int = 1) -> DataFrame:
    """The discovered videos of a lane (schemas.DISCOVERED) from the source registered under the name."""
    found = spark.read.format(name).option("days", days).load()
    found = found.withColumns({"state": F.lit(lane[0]), "source": F.lit(lane[1]), "snapshot_id": F.lit(0).cast("long")})
    named = slug(F.col("state"), F.col("source"), F.col("title"), F.col("hearing_date"))
    return found.filter("external_id <> ''").withColumn("slug", named).select(*schemas.DISCOVERED_COLUMNS)


def with_lanes(spark: SparkSession, batch: DataFrame, adapters: Mapping[Lane, str], days: int) -> DataFrame:
    """Discovered videos together with those of further lanes."""
    for lane, name in adapters.items():
        batch = batch.unionByName(read_lane(spark, lane, name, days))
    return batch


def check_lanes(lanes: Iterable[Lane], known: DataFrame, adapters: Mapping[Lane, str]) -> DataFrame:
    """The lanes as a table. A lane with neither landed pages nor a source raises a ValueError."""
    wanted = known.sparkSession.createDataFrame(sorted(set(lanes)), "state string, source string")
    unknown = [tuple(r) for r in wanted.join(known, ["state", "source"], "left_anti").collect() if tuple(r) not in adapters]
    if unknown:
        raise ValueError(f"no pages and no source for lanes: {unknown}")
    return wanted
