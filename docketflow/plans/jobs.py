"""Whole jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

Jobs that produce a next table version write it below the shared working folder
(`spark.checkpoint.dir`) and return what they wrote, read back; that cuts lineage
and keeps side effects from repeating when Spark recomputes a plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import catalog as C
from docketflow.operators import discovery as D
from docketflow.operators import lifecycle as L
from docketflow.operators import media as M
from docketflow.operators import reports as R
from docketflow.operators import runs as U
from docketflow.operators import transcripts as X
from docketflow.session import DEFAULT_AS_OF, fresh_dir, prepare
from docketflow.sources import pages as P
from docketflow.sources.buckets import BucketedTable
from docketflow.sources.lanes import Lane, check_lanes, with_lanes
from docketflow.sources.storage import is_written
from docketflow.sources.tables import Tables, distinct_videos, read_rows, read_stored, write_rows, write_stored


def _tables(spark: SparkSession, base: str) -> Tables:
    prepare(spark)
    return Tables(spark, base)


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write to a new path (never over existing data) and read the result back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- discovery ---------------------------------------------------------------------------------------

def archive_links_job(spark: SparkSession, base: str) -> DataFrame:
    """Video anchors of every successful archive page, with trimmed text and document position."""
    t = _tables(spark, base)
    return P.archive_links(t.archive_pages).select("state", "source", "snapshot_id", "position", "href", "link_text")


def hearing_dates_job(spark: SparkSession, base: str) -> DataFrame:
    """The English hearing date read from each archive link's text, or NULL."""
    t = _tables(spark, base)
    return D.hearing_dates(P.archive_links(t.archive_pages)).select("snapshot_id", "position", "link_text", "hearing_date")


def house_videos_job(spark: SparkSession, base: str) -> DataFrame:
    """Every archive link as a discovered video (id, title, URLs), any date."""
    t = _tables(spark, base)
    return D.house_videos(P.archive_links(t.archive_pages)).select(
        "snapshot_id", "position", "external_id", "title", "hearing_date", "video_page_url", "original_video_url"
    )


def house_discovery_job(spark: SparkSession, base: str, days: int = 1) -> DataFrame:
    """Archive discoveries inside each page's lookback window; failed pages are written as errors."""
    t = _tables(spark, base)
    pages = t.archive_pages
    _write_parquet(P.archive_page_errors(pages), fresh_dir(spark, "house-page-errors"))
    return D.house_discovery(pages, days).drop("fetched_at")


def listing_records_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per record of every landed listing page; page outcomes are written alongside."""
    t = _tables(spark, base)
    classified = P.listing_pages_classified(t.listing_pages)
    _write_parquet(classified.drop("records"), fresh_dir(spark, "listing-page-outcomes"))
    return P.listing_records(classified).select(
        "state", "source", "snapshot_id", "page", "position", "record_id", "date", "original_date", "user",
        "filename", "description", "original_filename", "duration",
    )


def senate_videos_job(spark: SparkSession, base: str) -> DataFrame:
    """Every listing record as a discovered video (date, title, URLs), no window or stop rule."""
    t = _tables(spark, base)
    recs = P.listing_records(P.listing_pages_classified(t.listing_pages))
    return D.senate_videos(recs).select(
        "snapshot_id", "page", "position", "external_id", "title", "hearing_date", "video_page_url", "original_video_url"
    )


def senate_discovery_job(spark: SparkSession, base: str, days: int = 1) -> DataFrame:
    """Listing discoveries the scan keeps (page loop, stop rule); failed pages are written as errors."""
    t = _tables(spark, base)
    pages = t.listing_pages
    _write_parquet(D.listing_page_errors(pages), fresh_dir(spark, "listing-page-errors"))
    return D.senate_discovery(pages, days).drop("fetched_at")


def listing_page_limits_job(spark: SparkSession, base: str) -> DataFrame:
    """Listing pages the scan keeps, with their record counts."""
    t = _tables(spark, base)
    limited = D.listing_page_limits(P.listing_pages_classified(t.listing_pages))
    return limited.filter("kept").select("state", "source", "snapshot_id", "page", "n_records")


def listing_cutoff_job(spark: SparkSession, base: str, days: int = 1) -> DataFrame:
    """Listing records left by the stop rule: the first record older than the cutoff ends its snapshot."""
    t = _tables(spark, base)
    return D.listing_scan(t.listing_pages, days).select("snapshot_id", "page", "position", "hearing_date")


def listing_page_failures_job(spark: SparkSession, base: str) -> DataFrame:
    """Per listing snapshot: failed and empty pages, whether the scan stopped, failing statuses."""
    t = _tables(spark, base)
    classified = P.listing_pages_classified(t.listing_pages)
    stops = D.listing_page_limits(classified).groupBy("snapshot_id").agg(F.max("stop_here").alias("stopped"))
    failed = F.col("outcome") == "failed"
    per = classified.groupBy("state", "source", "snapshot_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(failed).cast("long").alias("failed_pages"),
        F.count_if(F.col("outcome") == "empty").cast("long").alias("empty_pages"),
        F.min(F.when(failed, F.col("page"))).alias("first_failed_page"),
        F.array_sort(F.collect_set(F.when(failed, F.col("http_status")))).alias("statuses"),
    )
    return per.join(stops, "snapshot_id", "left").select(
        "state", "source", "snapshot_id", "pages", "failed_pages", "empty_pages",
        F.coalesce(F.col("stopped"), F.lit(False)).alias("stopped"), "first_failed_page", "statuses",
    )


def lookback_filter_job(spark: SparkSession, base: str, days: int = 1) -> DataFrame:
    """Discovered dates inside the lookback window (archive inclusive, listing strict)."""
    t = _tables(spark, base)
    return D.lookback_filter(t.archive_pages, t.listing_pages, days)


def video_slugs_job(spark: SparkSession, base: str) -> DataFrame:
    """The slug of every dated discovered video of both page kinds."""
    t = _tables(spark, base)
    return D.video_slugs(t.archive_pages, t.listing_pages)


def approx_distinct_hearings_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct source ids per lane across all landed pages, with exact page counts."""
    t = _tables(spark, base)
    return D.approx_distinct_hearings(t.archive_pages, t.listing_pages)


# ---- catalog merges ----------------------------------------------------------------------------------

def _stored_catalog(spark: SparkSession, version: str | None) -> BucketedTable | None:
    """The bucketed catalog that an earlier job wrote, if one is named."""
    return BucketedTable.open(spark, version, schemas.VIDEOS) if version else None


def _merge(spark: SparkSession, base: str, days: int, as_of: str, lanes: DataFrame | None = None,
           adapters: Mapping[Lane, str] | None = None, videos: DataFrame | None = None) -> tuple[Tables, DataFrame, C.MergeResult]:
    """Discover once and write the batch; merge it once and write the merge output with its flags.

    Rejects and the changed rows are then read from what was written, so the pages are
    parsed once and the merge runs once however many outputs use it.
    """
    t = _tables(spark, base)
    out = fresh_dir(spark, "merge")
    batch = with_lanes(spark, D.discovered_batch(t.archive_pages, t.listing_pages, days), adapters or {}, days)
    if lanes is not None:
        batch = batch.join(lanes, ["state", "source"], "left_semi").select(*batch.columns)
    batch = _write_parquet(batch, f"{out}/discovered")
    videos = videos if videos is not None else t.videos
    merge = C.merge_discovered(videos, batch, as_of)
    outcomes = _write_parquet(merge.outcomes, f"{out}/merged")
    rejects = _write_parquet(merge.rejects, f"{out}/slug_rejects")
    return t, batch, C.merge_from(videos, outcomes, rejects)


def video_upsert_job(spark: SparkSession, base: str, days: int = 1, as_of: str = DEFAULT_AS_OF, catalog: str | None = None) -> DataFrame:
    """The next catalog after merging all discoveries; slug rejects are written alongside.

    With `catalog`, the folder of the bucketed version that an earlier job wrote, only buckets with changes are written.
    """
    stored = _stored_catalog(prepare(spark), catalog)
    _, _, merge = _merge(spark, base, days, as_of, videos=stored and stored.rows())
    out = fresh_dir(spark, "video-upsert")
    if stored:
        return C.next_catalog(stored, merge.outcomes, f"{out}/videos").rows()
    write_stored(merge.catalog, f"{out}/videos", "videos")
    return read_stored(spark, f"{out}/videos", "videos")


def slug_rejects_job(spark: SparkSession, base: str, days: int = 1, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Discovered keys the merge refuses because their slug belongs to another video."""
    _, _, merge = _merge(spark, base, days, as_of)
    return merge.rejects


def rediscovery_changes_job(spark: SparkSession, base: str, days: int = 1, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Known videos whose names or URLs the merge changes, old and new values."""
    _, _, merge = _merge(spark, base, days, as_of)
    return C.rediscovery_changes(merge.outcomes)


def discover_job(spark: SparkSession, base: str, days: int = 1, as_of: str = DEFAULT_AS_OF, lanes: Iterable[Lane] | None = None,
                 adapters: Mapping[Lane, str] | None = None) -> DataFrame:
    """The whole discovery job: merge all lanes' discoveries and count per lane what happened.

    `adapters` names the registered data source of each lane that has one beside landed pages (see
    sources/lanes.py). `lanes` limits the job to some lanes; one without pages and source is an error.
    """
    t, adapters = _tables(spark, base), adapters or {}
    known = t.archive_pages.select("state", "source").unionByName(t.listing_pages.select("state", "source")).distinct()
    chosen = check_lanes(lanes, known, adapters) if lanes is not None else None
    if adapters:
        known = known.union(spark.createDataFrame(sorted(adapters), "state string, source string")).distinct()
    _, batch, merge = _merge(spark, base, days, as_of, chosen, adapters)
    out = fresh_dir(spark, "discover")
    write_stored(merge.catalog, f"{out}/videos", "videos")
    failed = _write_parquet(D.failed_pages(t.archive_pages, t.listing_pages), f"{out}/page_errors")
    return C.discover_counts(known if chosen is None else chosen, batch, merge, failed)


def _stored_transcripts(t: Tables, version: str | None) -> DataFrame | BucketedTable:
    """The transcripts of a bucketed version that an earlier job wrote, or the plain table."""
    return BucketedTable.open(t.spark, version, schemas.TRANSCRIPTS) if version else t.transcripts


def transcript_upsert_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, version: str | None = None) -> DataFrame:
    """The next transcripts table after merging the latest successful provider reply per video.

    With `version`, the folder of the version that an earlier job wrote, only buckets with new replies are written.
    """
    t = _tables(spark, base)
    out = fresh_dir(spark, "transcript-upsert")
    replies = _write_parquet(X.successful_replies(t.provider_responses, t.videos), f"{out}/replies")
    return X.save_transcripts(_stored_transcripts(t, version), replies, as_of, f"{out}/transcripts").rows()


def table_io_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the four stored tables with fixed schemas (lane-partitioned) and read the catalog back."""
    t = _tables(spark, base)
    out = fresh_dir(spark, "table-io")
    for name in ["videos", "transcripts", "job_runs", "job_logs"]:
        write_stored(getattr(t, name), f"{out}/{name}", name)
    return read_stored(spark, f"{out}/videos", "videos").distinct()


def catalog_validated_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the catalog keeping rows that meet its constraints; quarantine the rest with reasons."""
    t = _tables(spark, base)
    good, bad = C.validated_load(t.videos)
    out = fresh_dir(spark, "catalog-load")
    bad.write.parquet(f"{out}/quarantine")
    write_stored(good, f"{out}/videos", "videos")
    return read_stored(spark, f"{out}/videos", "videos")


def constraint_violations_job(spark: SparkSession, base: str) -> DataFrame:
    """Every key, not-null, length, domain and foreign-key breach of the stored tables."""
    t = _tables(spark, base)
    return C.constraint_violations(t.videos, t.transcripts, t.job_runs, t.job_logs)


def cascade_delete_job(spark: SparkSession, base: str) -> DataFrame:
    """Delete permanently failed videos and their transcripts; returns the remaining transcripts."""
    t = _tables(spark, base)
    doomed = t.videos.filter(F.col("status") == "permanent_failure").select("id")
    videos, transcripts = C.cascade_delete(t.videos, t.transcripts, doomed)
    out = fresh_dir(spark, "cascade-delete")
    write_stored(videos, f"{out}/videos", "videos")
    write_stored(transcripts, f"{out}/transcripts", "transcripts")
    return read_stored(spark, f"{out}/transcripts", "transcripts")


def video_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows of the videos named by status requests."""
    t = _tables(spark, base)
    return C.video_lookup(t.videos, t.transition_requests).select(*schemas.VIDEO_COLUMNS)


def transcript_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored transcripts of the videos named by provider replies."""
    t = _tables(spark, base)
    return C.transcript_lookup(t.transcripts, t.provider_responses)


# ---- lifecycle ---------------------------------------------------------------------------------------

def status_transition_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply status requests in order per video; returns one outcome per request."""
    t = _tables(spark, base)
    requests = L.requests_from_table(t.transition_requests, as_of)
    out = fresh_dir(spark, "status-transition")
    # The per-video fold runs once: both outputs are made from its written rows.
    folded = _write_parquet(L.fold_requests(t.videos, requests), f"{out}/folded")
    write_stored(C.apply_changes(t.videos, folded), f"{out}/videos", "videos")
    return _write_parquet(L.request_outcomes(folded, requests), f"{out}/outcomes").select(
        "seq", "id", "accepted", "status_before", "status_after", "retry_before", "retry_after"
    )


def failure_classify_job(spark: SparkSession, base: str) -> DataFrame:
    """The effective code and retry class of every processing error."""
    t = _tables(spark, base)
    return L.failure_classify(t.failure_events).select("seq", "video_id", "code", "retryable")


def failure_apply_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply processing errors to the catalog; returns the next catalog."""
    t = _tables(spark, base)
    requests = L.requests_from_failures(t.failure_events, as_of)
    out = fresh_dir(spark, "failure-apply")
    folded = _write_parquet(L.fold_requests(t.videos, requests), f"{out}/folded")
    write_stored(C.apply_changes(t.videos, folded), f"{out}/videos", "videos")
    applied = L.request_outcomes(folded, requests).filter("accepted").join(requests.select("seq", "last_error"), "seq")
    applied.select(
        F.lit("ERROR").alias("level"), F.concat(F.col("id"), F.lit(": "), F.col("last_error")).alias("message")
    ).write.parquet(f"{out}/logs")
    return read_stored(spark, f"{out}/videos", "videos")


def stuck_recovery_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, hours: int = 10) -> DataFrame:
    """Release videos stuck in flight past the threshold; returns the next catalog."""
    t = _tables(spark, base)
    rec = L.stuck_recovery(t.videos, as_of, hours)
    out = fresh_dir(spark, "stuck-recovery")
    write_stored(rec, f"{out}/videos", "videos")
    nxt = read_stored(spark, f"{out}/videos", "videos")
    counts = L.stuck_counts(rec)
    counts = _write_parquet(counts, f"{out}/counts")
    counts.filter("warning IS NOT NULL").select(
        "state", "source", F.lit("WARN").alias("level"), F.col("warning").alias("message"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    ).write.parquet(f"{out}/logs")
    return nxt


def retry_reset_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reset retries of abandoned videos; returns the next catalog."""
    t = _tables(spark, base)
    chosen = t.videos.filter(L.abandoned_filter(t.videos)).select("id")
    return L.retry_reset(t.videos, chosen, as_of)


def mark_permanent_failure_job(spark: SparkSession, base: str) -> DataFrame:
    """Mark abandoned videos as reviewed permanent failures; returns the next catalog."""
    t = _tables(spark, base)
    reviews = t.videos.filter(L.abandoned_filter(t.videos)).select(
        "id", F.lit("Retries exhausted").alias("reason"), F.lit(0).alias("review_order")
    )
    return L.mark_permanent_failure(t.videos, reviews)


def lifecycle_replay_job(spark: SparkSession, base: str) -> DataFrame:
    """Replay status requests and errors in time order; returns the final catalog."""
    t = _tables(spark, base)
    return L.lifecycle_replay(t.videos, t.transition_requests, t.failure_events)


# ---- queue and reports -------------------------------------------------------------------------------

def work_queue_job(spark: SparkSession, base: str, limit: int = 1000, max_retries: int = 5) -> DataFrame:
    """Per lane, the oldest unfinished hearings within the retry limit, ranked."""
    return R.work_queue(_tables(spark, base).videos, limit, max_retries)


def lane_backlog_job(spark: SparkSession, base: str, max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> DataFrame:
    """Per lane: queued, in-flight, finished, abandoned and permanently failed counts."""
    return R.lane_backlog(_tables(spark, base).videos, max_retries)


def abandoned_videos_job(spark: SparkSession, base: str, max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> DataFrame:
    """Per lane, failed videos with retries used up, newest hearing first."""
    return R.abandoned_videos(_tables(spark, base).videos, max_retries)


def abandoned_report_job(spark: SparkSession, base: str, lane: tuple[str, str] | None = None) -> DataFrame:
    """All lanes at once by default; pass (state, source) for one lane."""
    videos = _tables(spark, base).videos
    if lane is not None:
        videos = videos.filter((F.col("state") == lane[0]) & (F.col("source") == lane[1]))
    return R.abandoned_report(R.abandoned_videos(videos))


def queue_age_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per lane, how long queued work has waited and how much in-flight work is stale."""
    return R.queue_age(_tables(spark, base).videos, as_of)


def lane_health_trend_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, weeks: int = 8) -> DataFrame:
    """Per lane and week, run outcomes and the change of success percentage."""
    return U.lane_health_trend(_tables(spark, base).job_runs, as_of, weeks)


def lane_status_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Catalog videos per lane and status, as stored."""
    return R.lane_status_counts(_tables(spark, base).videos)


def retry_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of retry counts per lane and status."""
    return R.retry_histogram(_tables(spark, base).videos)


def top_error_messages_job(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per lane, the most common first lines of failed videos' last errors."""
    return R.top_error_messages(_tables(spark, base).videos, k)


def daily_ingest_volume_job(spark: SparkSession, base: str) -> DataFrame:
    """Per lane and day, videos added, completed, and the median hearing-to-catalog lag."""
    return R.daily_ingest_volume(_tables(spark, base).videos)


def hearings_per_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Per lane and hearing month, hearings and how far they have got."""
    return R.hearings_per_month(_tables(spark, base).videos)


def failure_breakdown_job(spark: SparkSession, base: str) -> DataFrame:
    """Per lane, context and retry class: errors, videos hit, first and last time."""
    t = _tables(spark, base)
    return R.failure_breakdown(t.failure_events, t.videos)


def approx_top_errors_job(spark: SparkSession, base: str) -> DataFrame:
    """Error messages holding at least 1% of all processing errors, with counts."""
    return R.approx_top_errors(_tables(spark, base).failure_events)


# ---- media -------------------------------------------------------------------------------------------

def _queue_routes(t: Tables) -> DataFrame:
    return M.download_routing(R.work_queue(t.videos), t.videos)


def download_routing_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Route each queued video for download: claim, reuse, skip or missing. The claimed catalog rows are written first."""
    from docketflow.plans import steps as S

    t = _tables(spark, base)
    out = fresh_dir(spark, "download-routing")
    routes, claimed = S.download_claims(_write_parquet(R.work_queue(t.videos), f"{out}/queue"), t.videos, as_of)
    routes = _write_parquet(routes, f"{out}/routes")
    _persist_videos(spark, claimed, f"{out}/claimed")
    return routes.select("id", "state", "source", "route", "reuse_key")


def source_preflight_job(spark: SparkSession, base: str) -> DataFrame:
    """Reachability of each claimed video's source from its latest probe."""
    t = _tables(spark, base)
    claims = _queue_routes(t).filter(F.col("route") == "claim")
    return M.source_preflight(claims, t.videos, t.source_probes)


def object_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """The storage key of each catalog video from lane, slug and hearing date."""
    return M.object_keys(_tables(spark, base).videos)


def pending_transfers_job(spark: SparkSession, base: str) -> DataFrame:
    """Reachable claimed videos split into already stored and still to copy."""
    t = _tables(spark, base)
    claims = _queue_routes(t).filter(F.col("route") == "claim")
    pre = M.source_preflight(claims, t.videos, t.source_probes)
    return M.pending_transfers(pre, t.videos, t.transfer_outcomes)


def transfer_validate_job(spark: SparkSession, base: str) -> DataFrame:
    """The verdict and message of every media transfer outcome."""
    t = _tables(spark, base)
    return M.transfer_validate(t.transfer_outcomes).select("video_id", "key", "finished_at", "verdict", "message")


def missing_media_job(spark: SparkSession, base: str) -> DataFrame:
    """Videos that claim stored media whose object is missing."""
    t = _tables(spark, base)
    return M.missing_media(t.videos, t.transfer_outcomes)


def object_key_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored keys compared with the keys the catalog rows should have."""
    return M.object_key_audit(_tables(spark, base).videos)


def storage_usage_job(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of valid stored media per lane and hearing month."""
    return M.storage_usage(_tables(spark, base).transfer_outcomes)


def transfer_failure_rate_job(spark: SparkSession, base: str) -> DataFrame:
    """Per lane and day, transfer attempts and failures by verdict."""
    t = _tables(spark, base)
    return M.transfer_failure_rate(t.transfer_outcomes, t.videos)


# ---- transcripts -------------------------------------------------------------------------------------

def transcript_extract_job(spark: SparkSession, base: str) -> DataFrame:
    """Text and language read out of every provider reply, or the reply as an error."""
    t = _tables(spark, base)
    return X.transcript_extract(t.provider_responses).select(
        "video_id", "provider", "received_at", "is_error", "text", "language", "error_message"
    )


def transcribe_routing_job(spark: SparkSession, base: str) -> DataFrame:
    """Route each queued video for transcription: error, missing, skip, complete or transcribe."""
    t = _tables(spark, base)
    queue = R.work_queue(t.videos).join(
        distinct_videos(t.videos, "s3_key").withColumnRenamed("s3_key", "media_location"), "id"
    )
    return X.transcribe_routing(queue, t.videos, t.transcripts)


def transcript_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """Per lane, how completed videos and stored transcripts line up."""
    t = _tables(spark, base)
    return X.transcript_coverage(t.videos, t.transcripts)


def transcript_language_mix_job(spark: SparkSession, base: str) -> DataFrame:
    """Per lane, transcripts per detected language and their share."""
    t = _tables(spark, base)
    return X.transcript_language_mix(t.transcripts, t.videos)


def transcript_length_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate transcript length quantiles per language, exact count and extremes."""
    return X.transcript_length_quantiles(_tables(spark, base).transcripts)


def provider_error_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Per provider and status code, failed replies and how many would be retried."""
    return X.provider_error_summary(_tables(spark, base).provider_responses)


# ---- runs --------------------------------------------------------------------------------------------

def daily_summary_job(spark: SparkSession, base: str, days: int = 7, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per lane and start date over recent runs: counts, totals and success percentage."""
    return U.daily_summary(_tables(spark, base).job_runs, as_of, days)


def health_report_job(spark: SparkSession, base: str, days: int = 7, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The daily summary with a to-do count, displayed percentage and green/yellow/red band."""
    return U.health_report(U.daily_summary(_tables(spark, base).job_runs, as_of, days))


def run_open_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, executor: str = "worker-spark") -> DataFrame:
    """Open one running run per lane; the runs and their start lines are written."""
    t = _tables(spark, base)
    lanes = t.archive_pages.select("state", "source").unionByName(t.listing_pages.select("state", "source"))
    opened = U.run_open(lanes, as_of, executor)
    out = fresh_dir(spark, "run-open")
    write_stored(t.job_runs.unionByName(opened), f"{out}/job_runs", "job_runs")
    U.run_open_logs(opened, as_of).write.parquet(f"{out}/new_logs")
    return opened


def run_log_job(spark: SparkSession, base: str, log_table: str | None = None) -> DataFrame:
    """Append the log lines of known runs, numbered per run, to a log table; returns the appended lines.

    `log_table` is a new table by default; lines that it already has are not appended again. How many lines
    were kept and dropped is written beside the batch.
    """
    t = _tables(spark, base)
    out = fresh_dir(spark, "run-log")
    lines = U.run_log(t.job_logs, t.job_runs)
    if log_table and is_written(spark, log_table):
        lines = lines.join(spark.read.parquet(log_table).select("id"), "id", "left_anti").select(*lines.columns)
    lines = _write_parquet(lines, f"{out}/batch")
    lines.write.mode("append").parquet(log_table or f"{out}/job_logs")
    kept = lines.agg(F.count("*").alias("kept"))
    kept.join(t.job_logs.agg(F.count("*").alias("_all"))).select("kept", (F.col("_all") - F.col("kept")).alias("dropped")).write.parquet(f"{out}/counts")
    return lines


def run_counters_job(spark: SparkSession, base: str) -> DataFrame:
    """Every run with its counters recomputed from counter events."""
    t = _tables(spark, base)
    return U.run_counters(t.job_runs, t.run_events)


def run_finalize_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Close open runs from their counters and crash lines; returns the next job_runs."""
    t = _tables(spark, base)
    nxt, crash_logs = U.run_finalize(t.job_runs, t.run_events, t.job_logs, as_of)
    out = fresh_dir(spark, "run-finalize")
    write_stored(nxt, f"{out}/job_runs", "job_runs")
    crash_logs.write.parquet(f"{out}/new_logs")
    return read_stored(spark, f"{out}/job_runs", "job_runs")


def run_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Per run: counters, need-work and duration in seconds and as text."""
    return U.run_summary(_tables(spark, base).job_runs)


def stale_runs_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, hours: int = 10) -> DataFrame:
    """Runs still open long after they started, with their last log time."""
    t = _tables(spark, base)
    return U.stale_runs(t.job_runs, t.job_logs, as_of, hours)


def counter_reconcile_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose stored counters differ from their counter events."""
    t = _tables(spark, base)
    return U.counter_reconcile(t.job_runs, t.run_events)


def run_duration_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate run duration quantiles per lane, exact count and maximum."""
    return U.run_duration_quantiles(_tables(spark, base).job_runs)


def log_level_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Log lines per day and level, with the runs that wrote them."""
    return U.log_level_daily(_tables(spark, base).job_logs)


def run_error_logs_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The latest error lines of each run."""
    return U.run_error_logs(_tables(spark, base).job_logs, k)


# ---- queue steps -------------------------------------------------------------------------------------

def _persist_videos(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write intermediate catalog rows (claims, changed rows) once and read them back."""
    write_rows(df, path, "videos")
    return read_rows(spark, path, "videos")


def _error_logs(rows: DataFrame, failed: Column) -> DataFrame:
    return rows.filter(failed).select(
        F.lit("ERROR").alias("level"), F.concat(F.col("id"), F.lit(": "), F.col("last_error_after")).alias("message")
    )


def download_step_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from docketflow.plans import steps as S

    t = _tables(spark, base)
    out = fresh_dir(spark, "download-step")
    queue = _write_parquet(R.work_queue(t.videos), f"{out}/queue")
    routes, claimed = S.download_claims(queue, t.videos, as_of)
    routes = _write_parquet(routes, f"{out}/routes")
    claimed = _persist_videos(spark, claimed, f"{out}/claimed")
    rows, changed = S.download_results(routes, claimed, t.source_probes, t.transfer_outcomes, as_of)
    changed = _persist_videos(spark, changed, f"{out}/changed")
    write_stored(C.apply_changes(t.videos, changed), f"{out}/videos", "videos")
    rows = _write_parquet(rows, f"{out}/outcomes")
    _error_logs(rows, F.col("outcome").isin("failed", "permanent_failure")).write.parquet(
        f"{out}/logs"
    )
    return rows.select("id", "route", "outcome", "status_after", "retry_after", "s3_key_after", "last_error_after")


def transcription_step_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                           providers: tuple[str, ...] = ("voxline",), version: str | None = None) -> DataFrame:
    """Transcription of the queue; `version` names the transcripts that an earlier job wrote."""
    from docketflow.plans import steps as S

    t = _tables(spark, base)
    stored = _stored_transcripts(t, version)
    transcripts = stored.rows() if version else stored
    out = fresh_dir(spark, "transcription-step")
    queue = _write_parquet(R.work_queue(t.videos).join(
        distinct_videos(t.videos, "s3_key").withColumnRenamed("s3_key", "media_location"), "id"
    ), f"{out}/queue")
    routes, claimed = S.transcription_claims(queue, t.videos, transcripts, as_of)
    routes = _write_parquet(routes, f"{out}/routes")
    claimed = _persist_videos(spark, claimed, f"{out}/claimed")
    rows, changed, saved = S.transcription_results(routes, claimed, t.provider_responses, as_of, list(providers))
    changed = _persist_videos(spark, changed, f"{out}/changed")
    write_stored(C.apply_changes(t.videos, changed), f"{out}/videos", "videos")
    X.save_transcripts(stored, saved, as_of, f"{out}/transcripts")
    rows = _write_parquet(rows, f"{out}/outcomes")
    _error_logs(rows, F.col("outcome").isin("failed", "permanent_failure") | (F.col("decision") == "reply_failed")).write.parquet(
        f"{out}/logs"
    )
    return rows.select("id", "route", "outcome", "status_after", "retry_after", "last_error_after")


def process_queue(spark: SparkSession, t: Tables, out: str, as_of: str, providers: list[str],
                  videos: DataFrame | BucketedTable | None = None, transcripts: DataFrame | BucketedTable | None = None,
                  queue: DataFrame | None = None,
                  max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> tuple[DataFrame, DataFrame, BucketedTable]:
    """Download then transcription for every queued video; returns (rows, next videos, next transcripts)."""
    from docketflow.plans import steps as S

    catalog = videos if isinstance(videos, BucketedTable) else None
    videos = catalog.rows() if catalog else videos if videos is not None else t.videos
    stored = transcripts if transcripts is not None else t.transcripts
    transcripts = stored.rows() if isinstance(stored, BucketedTable) else stored
    queue = queue if queue is not None else _write_parquet(R.work_queue(videos, max_retries=max_retries), f"{out}/queue")
    routes, claimed = S.download_claims(queue, videos, as_of, max_retries)
    routes = _write_parquet(routes, f"{out}/download_routes")
    claimed = _persist_videos(spark, claimed, f"{out}/download_claimed")
    down, after_down = S.download_results(routes, claimed, t.source_probes, t.transfer_outcomes, as_of, max_retries)
    down = _write_parquet(down, f"{out}/download_outcomes")
    after_down = _persist_videos(spark, after_down, f"{out}/downloaded")
    ready = down.filter(F.col("outcome").isin("downloaded", "reused")).select(
        "id", F.col("s3_key_after").alias("media_location")
    )
    t_routes, t_claimed = S.transcription_claims(ready, after_down, transcripts, as_of, max_retries)
    t_routes = _write_parquet(t_routes, f"{out}/transcribe_routes")
    t_claimed = _persist_videos(spark, t_claimed, f"{out}/transcribe_claimed")
    trans, t_changed, saved = S.transcription_results(
        t_routes, t_claimed, t.provider_responses, as_of, providers, max_retries
    )
    t_changed = _persist_videos(spark, t_changed, f"{out}/transcribed")
    changed = C.apply_changes(after_down, t_changed)
    if catalog:
        final = C.next_catalog(catalog, changed, f"{out}/videos").rows()
    else:
        write_stored(C.apply_changes(videos, changed), f"{out}/videos", "videos")
        final = read_stored(spark, f"{out}/videos", "videos")
    next_transcripts = X.save_transcripts(stored, saved, as_of, f"{out}/transcripts")
    trans = _write_parquet(trans, f"{out}/transcribe_outcomes")
    after = final.select("id", F.col("status").alias("status_after"), F.col("retry_count").alias("retry_after"))
    failed = F.col("outcome").isin("failed", "permanent_failure") | F.coalesce(
        F.col("t_decision") == "reply_failed", F.lit(False)
    )
    rows = (
        down.select("id", "state", "source", F.col("outcome").alias("download_outcome"))
        .join(trans.select("id", F.col("outcome").alias("transcribe_outcome"), F.col("decision").alias("t_decision")),
              "id", "left")
        .join(down.select("id", "outcome"), "id")
        .join(after, "id", "left")
        .select("id", "state", "source", "download_outcome", "transcribe_outcome", "status_after", "retry_after",
                F.when(failed, F.lit("failed")).otherwise(F.lit("processed")).alias("counted"))
    )
    return rows, final, next_transcripts


def process_queue_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                      providers: tuple[str, ...] = ("voxline",), version: str | None = None, catalog: str | None = None) -> DataFrame:
    """The whole queue; `version` and `catalog` name the bucketed transcripts and catalog that earlier jobs wrote."""
    t = _tables(spark, base)
    out = fresh_dir(spark, "process-queue")
    rows, _, _ = process_queue(spark, t, out, as_of, list(providers), _stored_catalog(spark, catalog), _stored_transcripts(t, version))
    rows = _write_parquet(rows, f"{out}/results")
    rows.select(
        F.lit(None).cast("string").alias("run_id"), F.col("counted").alias("kind"), F.lit(1).alias("n"),
        F.lit(as_of).cast("timestamp_ntz").alias("ts"), "id",
    ).write.parquet(f"{out}/run_events")
    return rows
