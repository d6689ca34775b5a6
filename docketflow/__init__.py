"""docketflow: Spark jobs that ingest and monitor catalogs of recorded public hearings.

The library turns landed archive and listing pages into a keyed video catalog,
moves catalog rows through a guarded download and transcription lifecycle, and
reports on runs, failures and abandoned items for every lane at once.

Layout:
    functions/  column expressions (text folding, dates, error classes, verdicts)
    sources/    fixed schemas, table reads and writes, page parsing
    operators/  DataFrame -> DataFrame operators (catalog, lifecycle, media, runs, reports)
    plans/      whole jobs that read tables from a folder and chain operators
    streaming/  Structured Streaming forms of the incremental jobs
"""

from docketflow.session import DEFAULT_AS_OF, prepare

__all__ = ["DEFAULT_AS_OF", "prepare"]
