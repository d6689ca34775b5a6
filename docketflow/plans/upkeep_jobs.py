"""Jobs that repair the catalog, find unused media, and publish hearings: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import discovery, feed, publishing, transcripts, upkeep
from docketflow.operators.catalog import apply_changes
from docketflow.session import DEFAULT_AS_OF, fresh_dir, prepare
from docketflow.sources.buckets import BucketedTable
from docketflow.sources.storage import written
from docketflow.sources.tables import Tables, read_stored, write_stored


WATCHED_PHRASES = ("school funding", "Water permit", "presupuesto", "Straße")


def _tables(spark: SparkSession, base: str) -> Tables:
    return Tables(prepare(spark), base)


def catalog_repair_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Writes the repaired catalog and lists each repair."""
    t = _tables(spark, base)
    repaired = written(upkeep.catalog_repair(t.videos, t.transcripts, t.transfer_outcomes, as_of), "repaired-rows")
    write_stored(apply_changes(t.videos, repaired), fresh_dir(spark, "catalog-repair"), "videos")
    return repaired.select(
        "id", "repair", "status_before", F.col("status").alias("status_after"), "s3_key_before", F.col("s3_key").alias("s3_key_after")
    )


def retranscription_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, min_per_minute: float = 1,
                        max_retries: int = schemas.DEFAULT_MAX_RETRIES, version: str | None = None) -> DataFrame:
    """Queues finished hearings with blank or nearly empty transcripts again, and lists them.

    Writes the next catalog and the next transcripts, and keeps the transcripts that it takes out. `version` names the
    bucketed transcripts that an earlier job wrote.
    """
    t = _tables(spark, base)
    stored = BucketedTable.open(spark, version, schemas.TRANSCRIPTS) if version else t.transcripts
    texts = stored.rows() if version else stored
    queued = written(upkeep.retranscription(t.videos, texts, t.transfer_outcomes, as_of, min_per_minute, max_retries), "queued-again")
    out = fresh_dir(spark, "retranscription")
    write_stored(apply_changes(t.videos, queued), f"{out}/videos", "videos")
    transcripts.withdraw_transcripts(stored, queued.select(F.col("id").alias("video_id")), f"{out}/transcripts")
    return queued.select(
        "id", "words", F.col("status").alias("status_after"), F.col("s3_key").alias("s3_key_after"), F.col("retry_count").alias("retry_after")
    )


def taken_down_job(spark: SparkSession, base: str) -> DataFrame:
    """Hearings that their source's archive no longer lists, and whether they are stored or can still be copied."""
    t = _tables(spark, base)
    return upkeep.taken_down(t.videos, t.archive_pages, t.source_probes, t.transfer_outcomes)


def catalog_sync_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes and returns the catalog as its change feed left it."""
    t = _tables(spark, base)
    changed = written(feed.catalog_sync(t.videos, t.status_changes), "synced-rows")
    out = fresh_dir(spark, "catalog-sync")
    write_stored(apply_changes(t.videos, changed), out, "videos")
    return read_stored(spark, out, "videos")


def stage_durations_job(spark: SparkSession, base: str, hours: int = schemas.DEFAULT_STUCK_HOURS) -> DataFrame:
    """How long videos stay in each status, per lane."""
    t = _tables(spark, base)
    return feed.stage_durations(t.status_changes, t.videos, hours)


def source_yield_job(spark: SparkSession, base: str) -> DataFrame:
    """Which lanes' pages still load but no longer give hearings."""
    t = _tables(spark, base)
    return discovery.source_yield(t.archive_pages, t.listing_pages)


def orphaned_media_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored objects that nothing in the catalog leads to, and their size."""
    t = _tables(spark, base)
    return upkeep.orphaned_media(t.videos, t.transfer_outcomes)


def retry_outcomes_job(spark: SparkSession, base: str, max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> DataFrame:
    """What became of videos after their first failure, per context of that failure."""
    return upkeep.retry_outcomes(_tables(spark, base).status_changes, max_retries)


def hearing_export_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes and returns the published hearings."""
    t = _tables(spark, base)
    return written(publishing.hearing_export(t.videos, t.transcripts), "hearings")


def transcript_index_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes and returns the word index of the published hearings, in term order, so that a lookup reads few files."""
    index = publishing.transcript_index(hearing_export_job(spark, base))
    return written(index.repartitionByRange("term", "id").sortWithinPartitions("term", "id"), "transcript-index")


def phrase_search_job(spark: SparkSession, base: str, phrases: tuple[str, ...] = WATCHED_PHRASES) -> DataFrame:
    """Published hearings that say a watched word or phrase, with the first place quoted."""
    t = _tables(spark, base)
    return publishing.phrase_search(publishing.hearing_export(t.videos, t.transcripts), phrases)


def rising_terms_job(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """What each lane's hearings turned to, month by month."""
    return publishing.rising_terms(hearing_export_job(spark, base), top)
