"""Discovery: landed archive and listing pages to discovered-video rows, per lane.

Every operator works on all lanes at once. Ordering rules of the listing scan
(page limits and the date stop rule) are windows over one snapshot, whose size
is bounded by the page limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.functions.dates import effective_listing_date, hearing_date, midnight_utc
from docketflow.functions.text import JS_SPACE, drop_first_mp4, slug
from docketflow.sources import pages as P

MAX_LISTING_PAGES = 20

_ID_AFTER_MARKER = r"video=([^&" + JS_SPACE[1:-1] + r"]*)"


def _house_site(state: Column, source: Column) -> Column:
    return F.concat(F.lit("https://"), F.lower(state), F.lit("-"), source, F.lit(".legis.example"))


def _house_media_site(state: Column, source: Column) -> Column:
    return F.concat(F.lit("https://media."), F.lower(state), F.lit("-"), source, F.lit(".legis.example"))


def hearing_dates(links: DataFrame) -> DataFrame:
    """Adds `hearing_date` (a date) read from each link's text."""
    return links.withColumn("hearing_date", hearing_date(F.col("link_text")))


def house_videos(links: DataFrame) -> DataFrame:
    """Archive links as discovered videos, any date (NULL allowed), non-empty external id only."""
    ext = F.regexp_extract(F.col("href"), _ID_AFTER_MARKER, 1)
    df = hearing_dates(links).withColumn("external_id", ext).filter(F.col("external_id") != "")
    return df.select(
        "state", "source", "snapshot_id", "fetched_at", "position", "external_id",
        drop_first_mp4(F.col("external_id")).alias("title"),
        midnight_utc(F.col("hearing_date")).alias("hearing_date"),
        F.concat(_house_site(F.col("state"), F.col("source")), F.col("href")).alias("video_page_url"),
        F.concat(
            _house_media_site(F.col("state"), F.col("source")), F.lit("/ArchiveVideoFiles/"), F.col("external_id")
        ).alias("original_video_url"),
    )


def house_discovery(archive_pages: DataFrame, days: int = 1) -> DataFrame:
    """Archive videos dated on or after each page's fetch time minus `days` x 24 h (inclusive)."""
    vids = house_videos(P.archive_links(archive_pages))
    cutoff = F.col("fetched_at") - F.make_dt_interval(days=F.lit(days))
    kept = vids.filter(F.col("hearing_date").isNotNull() & (F.col("hearing_date") >= cutoff))
    return kept.select(
        "state", "source", "snapshot_id", "position", "external_id",
        slug(F.col("state"), F.col("source"), F.col("title"), F.col("hearing_date")).alias("slug"),
        "title", "hearing_date", "video_page_url", "original_video_url", "fetched_at",
    )


def snapshot_fetch_times(classified: DataFrame) -> DataFrame:
    """A listing snapshot's fetch time: the least fetched_at of its pages."""
    return classified.groupBy("snapshot_id").agg(F.min("fetched_at").alias("snapshot_at"))


def with_listing_dates(records: DataFrame, classified: DataFrame, days: int) -> DataFrame:
    """Adds the effective record date, the snapshot fetch time and the cutoff."""
    snaps = snapshot_fetch_times(classified)
    return (
        records.join(snaps, "snapshot_id")
        .withColumn("hearing_date", effective_listing_date(F.col("date"), F.col("original_date")))
        .withColumn("cutoff", F.col("snapshot_at") - F.make_dt_interval(days=F.lit(days)))
    )


def senate_videos(records: DataFrame) -> DataFrame:
    """Listing records as discovered videos, any date, non-empty record id only."""
    rid = F.col("record_id")
    title = F.coalesce(
        F.when(F.col("filename") != "", F.col("filename")), F.concat(F.lit("Senate "), F.right(rid, F.lit(6)))
    )
    lower_state = F.lower(F.col("state"))
    return records.filter(F.coalesce(rid != "", F.lit(False))).select(
        "state", "source", "snapshot_id", "page", "position", "fetched_at",
        rid.alias("external_id"),
        drop_first_mp4(title).alias("title"),
        effective_listing_date(F.col("date"), F.col("original_date")).alias("hearing_date"),
        F.concat(
            F.lit("https://vod."), lower_state, F.lit("-"), F.col("source"), F.lit(".legis.example/vod/video/"), rid
        ).alias("video_page_url"),
        F.concat(
            F.lit("https://cdn-"), lower_state, F.lit(".media.example/outputs/"), rid, F.lit("/Default/HLS/out.m3u8")
        ).alias("original_video_url"),
    )


def listing_page_limits(classified: DataFrame, max_pages: int = MAX_LISTING_PAGES) -> DataFrame:
    """Pages the listing scan keeps: pages 1..max_pages, lone failures skipped, stop at two failures in a row.

    Returns every page of 1..max_pages with `kept` and `stop_here` flags, so callers can
    report on dropped pages as well as keep the rest. Also adds `snapshot_at`, the
    snapshot's fetch time over all its pages, from the same window partitioning.
    """
    snap = Window.partitionBy("snapshot_id")
    w = snap.orderBy("page")
    failed = F.col("outcome") == "failed"
    with_time = classified.withColumn("snapshot_at", F.min("fetched_at").over(snap))
    in_range = with_time.filter(F.col("page").between(1, max_pages))
    # A page that was never landed lies between two others, so those two don't follow each other.
    last_failed = F.coalesce(F.lag("failed").over(w) & (F.lag("page").over(w) == F.col("page") - 1), F.lit(False))
    flagged = in_range.withColumn("failed", failed).withColumn("stop_here", F.col("failed") & last_failed)
    flagged = flagged.withColumn(
        "stopped", F.max(F.col("stop_here").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)) > 0
    )
    return flagged.withColumn("kept", ~F.col("failed") & ~F.col("stopped"))


def listing_cutoff(records: DataFrame) -> DataFrame:
    """The stop rule: the first record older than the cutoff ends its snapshot.

    `records` carries `hearing_date` and `cutoff` (see `with_listing_dates`). Records
    before the stop with a valid date after the cutoff are kept; invalid dates and dates
    equal to the cutoff are dropped without stopping.
    """
    w = Window.partitionBy("snapshot_id").orderBy("page", "position").rowsBetween(Window.unboundedPreceding, 0)
    old = F.coalesce(F.col("hearing_date") < F.col("cutoff"), F.lit(False))
    marked = records.withColumn("passed_old", F.max(old.cast("int")).over(w) > 0)
    return marked.filter(~F.col("passed_old") & (F.col("hearing_date") > F.col("cutoff"))).drop("passed_old")


def listing_scan(listing_pages: DataFrame, days: int = 1) -> DataFrame:
    """Records the listing scan keeps: page loop, then the date stop rule, per snapshot.

    One parse of each body and one shuffle by snapshot: the page-loop windows, the
    snapshot fetch time and the stop-rule window all share that partitioning.
    """
    classified = P.listing_pages_classified(listing_pages)
    kept = listing_page_limits(classified).filter("kept")
    records = P.listing_records(kept.drop("fetched_at").withColumnRenamed("snapshot_at", "fetched_at"))
    dated = records.withColumn(
        "hearing_date", effective_listing_date(F.col("date"), F.col("original_date"))
    ).withColumn("cutoff", F.col("fetched_at") - F.make_dt_interval(days=F.lit(days)))
    return listing_cutoff(dated)


def senate_discovery(listing_pages: DataFrame, days: int = 1) -> DataFrame:
    """Listing videos the scan would keep: page loop, stop rule, non-empty ids.

    `fetched_at` of the result is the snapshot's fetch time, its arrival time.
    """
    vids = senate_videos(listing_scan(listing_pages, days))
    return vids.select(
        "state", "source", "snapshot_id", "page", "position", "external_id",
        slug(F.col("state"), F.col("source"), F.col("title"), F.col("hearing_date")).alias("slug"),
        "title", "hearing_date", "video_page_url", "original_video_url", "fetched_at",
    )


def lookback_filter(archive_pages: DataFrame, listing_pages: DataFrame, days: int = 1) -> DataFrame:
    """Dated discoveries inside the window: archive dates >= cutoff, listing dates > cutoff."""
    links = hearing_dates(P.archive_links(archive_pages))
    arch = links.select(
        F.lit("archive").alias("kind"), "snapshot_id", F.lit(1).alias("page"), "position",
        midnight_utc(F.col("hearing_date")).alias("hearing_date"),
        (F.col("fetched_at") - F.make_dt_interval(days=F.lit(days))).alias("cutoff"),
    ).filter(F.col("hearing_date").isNotNull() & (F.col("hearing_date") >= F.col("cutoff")))
    classified = P.listing_pages_classified(listing_pages)
    lst = with_listing_dates(P.listing_records(classified), classified, days).select(
        F.lit("listing").alias("kind"), "snapshot_id", "page", "position", "hearing_date", "cutoff"
    ).filter(F.col("hearing_date") > F.col("cutoff"))
    return arch.unionByName(lst).drop("cutoff")


def video_slugs(archive_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Slug of every dated discovered video of both page kinds."""
    h = house_videos(P.archive_links(archive_pages)).select(
        F.lit("archive").alias("kind"), "state", "source", "snapshot_id", F.lit(1).alias("page"), "position",
        "title", "hearing_date",
    )
    classified = P.listing_pages_classified(listing_pages)
    s = senate_videos(P.listing_records(classified)).select(
        F.lit("listing").alias("kind"), "state", "source", "snapshot_id", "page", "position", "title", "hearing_date"
    )
    both = h.unionByName(s).filter(F.col("hearing_date").isNotNull())
    return both.select(
        "kind", "snapshot_id", "page", "position",
        slug(F.col("state"), F.col("source"), F.col("title"), F.col("hearing_date")).alias("slug"),
    )


def discovered_batch(archive_pages: DataFrame, listing_pages: DataFrame, days: int = 1) -> DataFrame:
    """Both adapters' discoveries in arrival order (snapshot fetch time, snapshot, page, position)."""
    house = house_discovery(archive_pages, days).withColumn("page", F.lit(1))
    senate = senate_discovery(listing_pages, days)
    cols = [
        "state", "source", "external_id", "slug", "title", "hearing_date", "video_page_url", "original_video_url",
        F.col("fetched_at").alias("arrival_at"), "snapshot_id", "page", "position",
    ]
    return house.select(*cols).unionByName(senate.select(*cols))


def source_yield(archive_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Per lane and page kind: what the loaded snapshots found, and for how many the lane has yielded nothing usable.

    A hearing is usable if it has a date. The order of a lane's snapshots is only needed for its last two and its last
    good one, which are aggregates; so no lane is sorted in one task.
    """
    lane, snapshot = ["state", "source", "kind"], ["state", "source", "snapshot_id"]
    pages = archive_pages.filter(P.archive_page_ok(archive_pages)).groupBy(*snapshot).agg(F.min("fetched_at").alias("at"))
    classified = P.listing_pages_classified(listing_pages)
    listings = classified.groupBy(*snapshot).agg(F.min("fetched_at").alias("at"), F.count_if(F.col("outcome") != "failed").alias("_ok"))
    found = []
    for kind, loaded, videos in (
        ("archive", pages, house_videos(P.archive_links(archive_pages))),
        ("listing", listings.filter("_ok > 0").drop("_ok"), senate_videos(P.listing_records(classified))),
    ):
        hearings = videos.groupBy(*snapshot, "external_id").agg(F.count("hearing_date").alias("dated"))
        counts = hearings.groupBy(*snapshot).agg(F.count("*").alias("found"), F.count_if(F.col("dated") > 0).alias("usable"))
        found.append(loaded.join(counts, snapshot, "left").fillna(0, ["found", "usable"]).withColumn("kind", F.lit(kind)))
    snapshots = found[0].unionByName(found[1]).withColumn("order", F.struct("at", "snapshot_id"))
    lanes = snapshots.groupBy(*lane).agg(F.max("order").alias("last"), F.max(F.when(F.col("usable") > 0, F.col("order"))).alias("good"))
    last, before = F.col("order") == F.col("last"), F.col("order") < F.col("last")
    return snapshots.join(lanes, lane).groupBy(*lane).agg(
        F.count("*").alias("snapshots"), F.max("at").alias("latest_at"),
        *[F.max(F.when(last, F.col(c))).alias(f"latest_{c}") for c in ("found", "usable")],
        F.max_by("usable", F.when(before, F.col("order"))).alias("previous_usable"),
        F.count_if(F.col("good").isNull() | (F.col("order") > F.col("good"))).alias("barren"),
    ).withColumn("broken", (F.col("barren") > 0) & (F.col("barren") < F.col("snapshots")))


def listing_page_errors(listing_pages: DataFrame) -> DataFrame:
    """One error row per failed listing page, with its lane."""
    return (
        P.listing_pages_classified(listing_pages)
        .filter(F.col("outcome") == "failed")
        .select(
            "state", "source", "snapshot_id", "page", "http_status",
            F.format_string("Listing page %d failed (status %s)", F.col("page"), F.col("http_status").cast("string"))
            .alias("error"),
        )
    )


def failed_pages(archive_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Failed pages of both kinds, one error row each, with their lane."""
    arch = P.archive_page_errors(archive_pages).select(
        "state", "source", "snapshot_id", F.lit(1).alias("page"), "http_status", "error"
    )
    return arch.unionByName(listing_page_errors(listing_pages))


def approx_distinct_hearings(archive_pages: DataFrame, listing_pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per lane, an HLL estimate of distinct source ids across all pages, and the exact page count."""
    h = house_videos(P.archive_links(archive_pages)).select("state", "source", "external_id")
    s = senate_videos(P.listing_records(P.listing_pages_classified(listing_pages))).select(
        "state", "source", "external_id"
    )
    est = h.unionByName(s).groupBy("state", "source").agg(
        F.approx_count_distinct("external_id", rsd).cast("double").alias("est_distinct")
    )
    page_rows = (
        archive_pages.select("state", "source")
        .unionByName(listing_pages.select("state", "source"))
        .groupBy("state", "source")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    return est.join(page_rows, ["state", "source"], "left").select(
        "state", "source", "est_distinct", F.coalesce("pages", F.lit(0)).cast("long").alias("pages")
    )
