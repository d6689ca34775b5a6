"""Catalog merges and integrity: idempotent upserts, slug ownership, constraints, deletes.

Each change operator returns the next version of a table as a DataFrame; callers
write it to a new path. Merges are equi-joins on the natural key, pre-aggregated
per key so that repeated discoveries never multiply rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions.ids import stable_id
from docketflow.session import work_root
from docketflow.sources.buckets import BUCKETS, BucketedTable
from docketflow.sources.storage import written
from docketflow.sources.tables import distinct_videos

NATURAL_KEY = ["state", "source", "external_id"]
UPDATABLE = ["slug", "title", "video_page_url", "original_video_url"]


def _arrival(df: DataFrame) -> Column:
    return F.struct("arrival_at", "snapshot_id", "page", "position")


def batch_keys(batch: DataFrame) -> DataFrame:
    """One row per natural key: the last arrival's slug, title and URLs, the first arrival's date.

    A plain aggregation with map-side partial merging, so a key seen many times
    never gathers its rows in one place. The result carries both arrival orders, so
    key summaries of separate batches combine with `combine_keys`.
    """
    order = _arrival(batch)
    last = F.max_by(F.struct(*UPDATABLE), order)
    return batch.groupBy(*NATURAL_KEY).agg(
        last.alias("last"),
        F.max(order).alias("last_arrival"),
        F.min_by("hearing_date", order).alias("hearing_date"),
        F.min(order).alias("first_arrival"),
    ).select(*NATURAL_KEY, *[F.col(f"last.{c}").alias(c) for c in UPDATABLE], "last_arrival", "hearing_date",
             "first_arrival")


def combine_keys(keys: DataFrame) -> DataFrame:
    """Combine key summaries (as `batch_keys` gives them) of several batches into one per key."""
    return keys.groupBy(*NATURAL_KEY).agg(
        F.max_by(F.struct(*UPDATABLE), "last_arrival").alias("last"),
        F.max("last_arrival").alias("last_arrival"),
        F.min_by("hearing_date", "first_arrival").alias("hearing_date"),
        F.min("first_arrival").alias("first_arrival"),
    ).select(*NATURAL_KEY, *[F.col(f"last.{c}").alias(c) for c in UPDATABLE], "last_arrival", "hearing_date",
             "first_arrival")


def _slug_holders(catalog: DataFrame) -> DataFrame:
    """Per slug, its least holder and the least one of another natural key: enough to find the least holder
    that is not a key's own video, however many videos share the key."""
    holder = F.struct("id", F.struct(*NATURAL_KEY).alias("key"))
    holders = catalog.filter(F.col("slug").isNotNull()).groupBy("slug", *NATURAL_KEY).agg(F.min("id").alias("id"))
    holders = holders.select("slug", holder.alias("holder"))
    first = holders.groupBy("slug").agg(F.min("holder").alias("holder1"))
    second = (
        holders.join(first, "slug")
        .filter(F.col("holder.key") != F.col("holder1.key"))
        .groupBy("slug")
        .agg(F.min("holder").alias("holder2"))
    )
    return first.join(second, "slug", "left")


@dataclass
class MergeResult:
    """The next catalog, the rejected keys, and per-key merge outcomes."""

    catalog: DataFrame
    rejects: DataFrame
    outcomes: DataFrame


def merge_discovered(videos: DataFrame, batch: DataFrame, as_of: str) -> MergeResult:
    """Idempotent merge of a discovery batch into the catalog on (state, source, external_id).

    Known keys change only slug, title and both URLs (last arrival) plus updated_at;
    new keys are inserted as pending with the first arrival's date. A key whose slug
    belongs to another video, or was claimed by an earlier-arriving accepted key, is
    rejected whole.
    """
    return merge_keys(videos, batch_keys(batch), as_of)


def merge_keys(videos: DataFrame, keys: DataFrame, as_of: str) -> MergeResult:
    """The merge of `merge_discovered`, from key summaries rather than discovered rows.

    Only catalog rows that share a natural key or a candidate slug with the batch are
    aggregated (semi-joins, broadcast when the batch is small); the changed rows then
    replace their base rows through one anti-join, so a small batch never reshuffles
    the whole catalog by key or slug.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    work_root(keys.sparkSession)
    # The key summaries and the catalog rows they touch are small and read several times:
    # checkpointing them cuts the lineage so the batch and the catalog are not recomputed.
    keys = keys.checkpoint()
    matched = distinct_videos(videos.join(keys.select(*NATURAL_KEY).distinct(), NATURAL_KEY, "left_semi")).checkpoint()
    candidates = distinct_videos(videos.join(keys.select("slug").distinct(), "slug", "left_semi"), "slug", *NATURAL_KEY).checkpoint()

    # A key may keep any slug that a video of its own has.
    own = matched.select(*NATURAL_KEY).distinct()
    own_slugs = matched.select(*NATURAL_KEY, "slug").distinct().withColumn("_own_slug", F.lit(True))
    k = keys.join(own_slugs, [*NATURAL_KEY, "slug"], "left").join(_slug_holders(candidates), "slug", "left")
    exempt = F.coalesce("_own_slug", F.lit(False))

    def not_own(h: str) -> Column:
        return F.col(h).isNotNull() & ~F.col(f"{h}.key").eqNullSafe(F.struct(*NATURAL_KEY))

    owner = F.when(not_own("holder1"), F.col("holder1.id")).when(not_own("holder2"), F.col("holder2.id"))
    k = k.withColumn("owner_id", F.when(~exempt, owner)).withColumn("exempt", exempt).checkpoint()

    # Among keys not owned elsewhere, the earliest first arrival keeps a contested slug.
    contenders = k.filter(F.col("owner_id").isNull())
    winners = contenders.groupBy("slug").agg(F.min("first_arrival").alias("winning_arrival"))
    k = k.join(winners, "slug", "left")
    reason = (
        F.when(F.col("owner_id").isNotNull(), F.lit("owned"))
        .when(~F.col("exempt") & (F.col("first_arrival") != F.col("winning_arrival")), F.lit("earlier_arrival"))
    )
    k = k.withColumn("reason", reason).checkpoint()

    rejects = k.filter(F.col("reason").isNotNull()).select(
        *NATURAL_KEY, "slug", "reason", F.when(F.col("reason") == "owned", F.col("owner_id")).alias("owner_id")
    )
    accepted = k.filter(F.col("reason").isNull()).select(
        *NATURAL_KEY, *[F.col(c).alias(f"new_{c}") for c in UPDATABLE], F.col("hearing_date").alias("new_hearing_date"),
    )

    updated = matched.join(accepted, NATURAL_KEY).select(
        *[
            F.col(f"new_{c}").alias(c) if c in UPDATABLE
            else as_of_ts.alias(c) if c == "updated_at"
            else F.col(c)
            for c in schemas.VIDEO_COLUMNS
        ],
        F.lit("updated").alias("merge"),
        *[F.col(c).alias(f"old_{c}") for c in UPDATABLE],
    )
    new_id = stable_id("video", F.col("state"), F.col("source"), F.col("external_id"))
    fresh = {
        "id": new_id, "hearing_date": F.col("new_hearing_date"), "s3_key": F.lit(None).cast("string"),
        "status": F.lit("pending"), "retry_count": F.lit(0), "last_error": F.lit(None).cast("string"),
        "created_at": as_of_ts, "updated_at": as_of_ts,
    }
    inserted = accepted.join(own.select(*NATURAL_KEY), NATURAL_KEY, "left_anti").select(
        *[
            fresh[c].alias(c) if c in fresh
            else F.col(f"new_{c}").alias(c) if c in UPDATABLE
            else F.col(c)
            for c in schemas.VIDEO_COLUMNS
        ],
        F.lit("inserted").alias("merge"),
        *[F.lit(None).cast("string").alias(f"old_{c}") for c in UPDATABLE],
    )
    outcomes = updated.unionByName(inserted)
    return MergeResult(apply_changes(videos, outcomes), rejects, outcomes)


def merge_from(base: DataFrame, outcomes: DataFrame, rejects: DataFrame) -> MergeResult:
    """A merge result from written outcomes (changed rows with merge flags) and rejects."""
    return MergeResult(apply_changes(base, outcomes), rejects, outcomes)


def rediscovery_changes(outcomes: DataFrame) -> DataFrame:
    """Known videos the merge renamed: old and new slug, title and URLs, when any of them changed."""
    changed = F.lit(False)
    for c in UPDATABLE:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return outcomes.filter((F.col("merge") == "updated") & changed).select(
        "id", "state", "source", "external_id",
        F.col("old_title"), F.col("title").alias("new_title"),
        F.col("old_slug"), F.col("slug").alias("new_slug"),
        F.col("old_video_page_url"), F.col("video_page_url").alias("new_video_page_url"),
        F.col("old_original_video_url"), F.col("original_video_url").alias("new_original_video_url"),
    ).dropDuplicates(["id"])


def discover_counts(
    lanes: DataFrame, batch: DataFrame, merge: MergeResult, failed_pages: DataFrame
) -> DataFrame:
    """Per lane: discovered rows, inserted keys, updated videos, rejected keys and failed pages."""
    def per_lane(df: DataFrame, name: str, expr: Column) -> DataFrame:
        return df.groupBy("state", "source").agg(expr.alias(name))

    parts = [
        per_lane(batch, "discovered", F.count(F.lit(1))),
        per_lane(merge.outcomes.filter(F.col("merge") == "inserted"), "new_videos",
                 F.count_distinct("state", "source", "external_id")),
        per_lane(merge.outcomes.filter(F.col("merge") == "updated"), "updated_videos", F.count_distinct("id")),
        per_lane(merge.rejects, "rejected", F.count(F.lit(1))),
        per_lane(failed_pages, "failed_pages", F.count(F.lit(1))),
    ]
    out = lanes
    for p in parts:
        out = out.join(p, ["state", "source"], "left")
    return out.select(
        "state", "source",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["discovered", "new_videos", "updated_videos", "rejected", "failed_pages"]],
    )


def apply_changes(base: DataFrame, changed: DataFrame, copies: bool = True) -> DataFrame:
    """The catalog with `changed` rows (matched on id) replacing their base rows.

    Phases that touch few rows carry only those rows; the full catalog is rebuilt once,
    with an anti-join whose small side adaptive execution broadcasts after measuring it. A base without
    `copies` is not shuffled to remove them.
    """
    cols = schemas.VIDEO_COLUMNS
    kept = (distinct_videos(base) if copies else base).join(changed.select("id"), "id", "left_anti")
    return kept.select(*cols).unionByName(changed.select(*cols))


def store_catalog(videos: DataFrame, folder: str, buckets: int = BUCKETS) -> BucketedTable:
    """The first version of a catalog bucketed by id, without copies."""
    return BucketedTable.create(distinct_videos(videos).select(*schemas.VIDEO_COLUMNS), "id", folder, buckets)


def next_catalog(catalog: BucketedTable, changed: DataFrame, folder: str) -> BucketedTable:
    """The next version after `apply_changes`: only buckets with changed rows are read and written."""
    return catalog.updated(changed, lambda rows, new: apply_changes(rows, new, copies=False), folder)


def video_lookup(videos: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalog rows whose id is requested; unknown ids give no row."""
    return distinct_videos(videos.join(ids.select("id").distinct(), "id", "left_semi"))


def transcript_lookup(transcripts: DataFrame, video_ids: DataFrame) -> DataFrame:
    """Stored transcripts of the requested videos (every row of a video with two)."""
    return transcripts.join(video_ids.select("video_id").distinct(), "video_id", "left_semi").select(
        *schemas.TRANSCRIPT_COLUMNS
    )


def cascade_delete(videos: DataFrame, transcripts: DataFrame, deleted_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove videos and their transcripts; transcripts of never-known videos stay."""
    gone = deleted_ids.select("id").distinct()
    next_videos = videos.join(gone, "id", "left_anti").select(*schemas.VIDEO_COLUMNS)
    next_transcripts = transcripts.join(
        gone.withColumnRenamed("id", "video_id"), "video_id", "left_anti"
    ).select(*schemas.TRANSCRIPT_COLUMNS)
    return next_videos, next_transcripts


def _shared(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Keys (all parts non-NULL) that more than one distinct row holds, written."""
    keyed = df
    for c in cols:
        keyed = keyed.filter(F.col(c).isNotNull())
    counts = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    return written(counts.withColumn(name, F.lit(True)), "shared-keys")


def validated_load(videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the catalog export into good rows and quarantined rows with the rules they break.

    Copies are removed once, in a written table that both results and all key counts read. The shared keys are
    written too, so whole rows are only shuffled for a rule that very many keys break.
    """
    rows = written(videos.distinct(), "catalog-rows")
    rows = rows.join(_shared(rows, ["id"], "dup_id"), ["id"], "left")
    rows = rows.join(_shared(rows, NATURAL_KEY, "dup_key"), NATURAL_KEY, "left")
    rows = rows.join(_shared(rows, ["slug"], "dup_slug"), ["slug"], "left")

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    rules = [
        ("state_invalid", blank("state") | (F.length("state") > 2)),
        ("source_missing", blank("source")),
        ("external_id_missing", blank("external_id")),
        ("slug_missing", blank("slug")),
        ("status_invalid", ~F.coalesce(F.col("status").isin(schemas.VIDEO_STATUSES), F.lit(False))),
        ("retry_negative", F.coalesce(F.col("retry_count") < 0, F.lit(False))),
        ("id_shared", F.coalesce(F.col("dup_id"), F.lit(False))),
        ("natural_key_shared", F.coalesce(F.col("dup_key"), F.lit(False))),
        ("slug_shared", F.coalesce(F.col("dup_slug"), F.lit(False))),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    checked = rows.withColumn("broken_rules", broken)
    good = checked.filter(F.size("broken_rules") == 0).select(*schemas.VIDEO_COLUMNS)
    bad = checked.filter(F.size("broken_rules") > 0).select(*schemas.VIDEO_COLUMNS, "broken_rules")
    return good, bad


def _table_violations(df: DataFrame, table: str, key_rules: list[tuple[str, list[str]]],
                      row_rules: list[tuple[str, str, Column]]) -> DataFrame:
    """All key and row rules of one table in one scan and one shuffle.

    Each row emits one entry per key rule (its key value, when all parts are non-NULL)
    and one per row rule it breaks (its id); entries are counted per (rule, columns,
    value). Key entries count as violations when more than one row holds the value.
    """
    entries = []
    for rule, cols in key_rules:
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        parts = F.array(*[F.col(c).cast("string") for c in cols])
        entries.append(F.when(complete, F.struct(F.lit(rule).alias("rule"), F.lit(",".join(cols)).alias("columns"),
                                                parts.alias("parts"), F.lit(True).alias("is_key"))))
    for rule, column, cond in row_rules:
        entries.append(F.when(F.coalesce(cond, F.lit(False)),
                              F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("columns"),
                                       F.array(F.col("id").cast("string")).alias("parts"), F.lit(False).alias("is_key"))))
    exploded = df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select("e.*")
    counted = exploded.groupBy("rule", "columns", "parts", "is_key").agg(F.count(F.lit(1)).alias("n"))
    # Keys are counted by their parts, since a part may hold the separator, and joined only for display.
    value = F.when(F.size("parts") == 1, F.get("parts", F.lit(0))).otherwise(F.array_join("parts", "|"))
    return counted.filter(~F.col("is_key") | (F.col("n") > 1)).select(
        F.lit(table).alias("table_name"), "rule", "columns", value.alias("value"), "n"
    )


def _not_null(cols: list[str]) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for c in cols]


def _longer(column: str, limit: int) -> tuple[str, str, Column]:
    return ("length", column, F.length(column) > limit)


def _orphans(child: DataFrame, column: str, parent_ids: DataFrame, table: str) -> DataFrame:
    missing = child.select(column).filter(F.col(column).isNotNull()).join(
        parent_ids.select(F.col("id").alias(column)).distinct(), column, "left_anti"
    )
    return missing.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(column).alias("columns"),
        "value", "n",
    )


def constraint_violations(videos: DataFrame, transcripts: DataFrame, runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Every breach of the stored tables' key, not-null, length, domain and foreign-key rules."""
    parts = [
        _table_violations(
            videos, "videos",
            [("primary_key", ["id"]), ("unique", NATURAL_KEY), ("unique", ["slug"])],
            _not_null(["id", "state", "source", "external_id", "slug", "status"])
            + [_longer("state", 2),
               ("domain", "status", F.col("status").isNotNull() & ~F.col("status").isin(schemas.VIDEO_STATUSES))],
        ),
        _table_violations(
            transcripts, "transcripts", [("primary_key", ["id"]), ("unique", ["video_id"])],
            _not_null(["id", "video_id"]),
        ),
        _table_violations(
            runs, "job_runs", [("primary_key", ["id"])],
            _not_null(["id", "state", "source", "executor", "start_time"])
            + [_longer("state", 15), _longer("source", 15), _longer("executor", 100),
               ("domain", "status", F.col("status").isNotNull() & ~F.col("status").isin(schemas.RUN_STATUSES))],
        ),
        _table_violations(logs, "job_logs", [("primary_key", ["id"])],
                          _not_null(["id", "level", "message"]) + [_longer("level", 10)]),
        _orphans(transcripts, "video_id", videos, "transcripts"),
        _orphans(logs, "run_id", runs, "job_logs"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) for the lookups and the cascading delete.
VIDEO_LOOKUP_SQL = "SELECT DISTINCT * FROM videos WHERE id IN (SELECT id FROM transition_requests)"
TRANSCRIPT_LOOKUP_SQL = "SELECT * FROM transcripts WHERE video_id IN (SELECT video_id FROM provider_responses)"
CASCADE_DELETE_SQL = """
SELECT * FROM transcripts
WHERE video_id IS NULL OR video_id NOT IN (SELECT id FROM videos WHERE status = 'permanent_failure')
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH e AS (
  SELECT 'videos' AS table_name, 'primary_key' AS rule, 'id' AS columns, id AS value, true AS is_key FROM videos WHERE id IS NOT NULL
  UNION ALL SELECT 'videos', 'unique', 'state,source,external_id', state || '|' || source || '|' || external_id, true FROM videos
    WHERE state IS NOT NULL AND source IS NOT NULL AND external_id IS NOT NULL
  UNION ALL SELECT 'videos', 'unique', 'slug', slug, true FROM videos WHERE slug IS NOT NULL
  UNION ALL SELECT 'videos', 'not_null', c, id, false FROM (
      SELECT id, unnest(list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN state IS NULL THEN 'state' END,
                                     CASE WHEN source IS NULL THEN 'source' END,
                                     CASE WHEN external_id IS NULL THEN 'external_id' END,
                                     CASE WHEN slug IS NULL THEN 'slug' END, CASE WHEN status IS NULL THEN 'status' END],
                                    lambda x: x IS NOT NULL)) AS c FROM videos)
  UNION ALL SELECT 'videos', 'length', 'state', id, false FROM videos WHERE length(state) > 2
  UNION ALL SELECT 'videos', 'domain', 'status', id, false FROM videos WHERE status IS NOT NULL
    AND status NOT IN ('pending', 'downloading', 'downloaded', 'transcribing', 'completed', 'failed', 'permanent_failure')
  UNION ALL SELECT 'transcripts', 'primary_key', 'id', id, true FROM transcripts WHERE id IS NOT NULL
  UNION ALL SELECT 'transcripts', 'unique', 'video_id', video_id, true FROM transcripts WHERE video_id IS NOT NULL
  UNION ALL SELECT 'transcripts', 'not_null', 'id', id, false FROM transcripts WHERE id IS NULL
  UNION ALL SELECT 'transcripts', 'not_null', 'video_id', id, false FROM transcripts WHERE video_id IS NULL
  UNION ALL SELECT 'job_runs', 'primary_key', 'id', id, true FROM job_runs WHERE id IS NOT NULL
  UNION ALL SELECT 'job_runs', 'not_null', c, id, false FROM (
      SELECT id, unnest(list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN state IS NULL THEN 'state' END,
                                     CASE WHEN source IS NULL THEN 'source' END,
                                     CASE WHEN executor IS NULL THEN 'executor' END,
                                     CASE WHEN start_time IS NULL THEN 'start_time' END], lambda x: x IS NOT NULL)) AS c
      FROM job_runs)
  UNION ALL SELECT 'job_runs', 'length', 'state', id, false FROM job_runs WHERE length(state) > 15
  UNION ALL SELECT 'job_runs', 'length', 'source', id, false FROM job_runs WHERE length(source) > 15
  UNION ALL SELECT 'job_runs', 'length', 'executor', id, false FROM job_runs WHERE length(executor) > 100
  UNION ALL SELECT 'job_runs', 'domain', 'status', id, false FROM job_runs WHERE status IS NOT NULL
    AND status NOT IN ('running', 'completed', 'failed', 'completed_with_errors')
  UNION ALL SELECT 'job_logs', 'primary_key', 'id', CAST(id AS VARCHAR), true FROM job_logs WHERE id IS NOT NULL
  UNION ALL SELECT 'job_logs', 'not_null', c, CAST(id AS VARCHAR), false FROM (
      SELECT id, unnest(list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN level IS NULL THEN 'level' END,
                                     CASE WHEN message IS NULL THEN 'message' END], lambda x: x IS NOT NULL)) AS c
      FROM job_logs)
  UNION ALL SELECT 'job_logs', 'length', 'level', CAST(id AS VARCHAR), false FROM job_logs WHERE length(level) > 10
)
SELECT table_name, rule, columns, value, count(*) AS n FROM e GROUP BY ALL HAVING NOT bool_or(is_key) OR count(*) > 1
UNION ALL
SELECT 'transcripts', 'foreign_key', 'video_id', video_id, count(*) FROM transcripts
WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT id FROM videos WHERE id IS NOT NULL) GROUP BY video_id
UNION ALL
SELECT 'job_logs', 'foreign_key', 'run_id', run_id, count(*) FROM job_logs
WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT id FROM job_runs WHERE id IS NOT NULL) GROUP BY run_id
"""

STORED_CATALOG_SQL = "SELECT DISTINCT * FROM videos"

VALID_CATALOG_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM videos)
QUALIFY length(state) BETWEEN 1 AND 2 AND source <> '' AND external_id <> '' AND slug <> ''
        AND status IN ('pending', 'downloading', 'downloaded', 'transcribing', 'completed', 'failed', 'permanent_failure')
        AND coalesce(retry_count, 0) >= 0 AND count(*) OVER (PARTITION BY id) = 1
        AND count(*) OVER (PARTITION BY state, source, external_id) = 1 AND count(*) OVER (PARTITION BY slug) = 1
"""
