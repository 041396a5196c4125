"""Ingest jobs: catalog snapshots from the track feed, store rows, change filters, validation."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import audit, ingest
from tracklake.plans.common import DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART, table
from tracklake.session import new_run_dir
from tracklake.sources import pages, snapshots

# Sync mark used by the change filter: 2026-01-01T00:00:00Z in epoch µs.
SINCE_MARK = 1767225600000000


def load_library(spark: SparkSession, records: DataFrame, out_dir: str) -> str:
    """Write the catalog, the per-user load stats and the artist cache and publish them together.

    The catalog is written once; the stats are counted from the written files.
    """
    catalog = ingest.library_snapshot(records, DEFAULT_ALBUM_ART, DEFAULT_ARTIST_ART)
    artists = ingest.extract_artists(records)
    loaded_at = dt.datetime.now(dt.timezone.utc)
    snapshot = loaded_at.strftime("%Y%m%dT%H%M%S%f")
    catalog_dir = os.path.join(out_dir, "song_catalog")
    path = snapshots.write_snapshot(catalog, catalog_dir, snapshot)
    written = spark.read.schema(catalog.schema).parquet(path)
    stats = written.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_songs")).withColumn(
        "loaded_at", F.lit(loaded_at)
    )
    paths = {catalog_dir: path}
    for name, df in (("artists", artists), ("load_stats", stats)):
        table_dir = os.path.join(out_dir, name)
        paths[table_dir] = snapshots.write_snapshot(df, table_dir, snapshot)
    snapshots.mark_published(spark, paths, snapshot)
    return path


def library_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of every user's catalog from the track feed, read back from its snapshot."""
    out = new_run_dir(spark, "library-load")
    path = load_library(spark, table(spark, root, "track_feed"), out)
    return spark.read.parquet(path)


def store_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Store tracks as catalog rows of type 7."""
    return ingest.store_songs(table(spark, root, "store_tracks"), DEFAULT_ALBUM_ART,
                              DEFAULT_ARTIST_ART)


def changes_since(spark: SparkSession, root: str) -> DataFrame:
    """Track records modified at or after the sync mark."""
    return ingest.changes_since(table(spark, root, "track_feed"), SINCE_MARK)


@dataclass
class Checked:
    """A feed after its check: all records as they came, the problems of each, and how many there are of both."""

    records: DataFrame
    problems: DataFrame
    n_records: int
    n_problems: int


def pass_on(records: DataFrame, problems: Column, path: str) -> Checked:
    """Write all records with the problems found in them, in one pass that also counts both."""
    seen = Observation()
    checked = records.withColumn("problems", problems)
    checked.observe(seen, F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(F.size("problems")), F.lit(0)).alias("problems")
                    ).write.parquet(path)
    written = records.sparkSession.read.schema(checked.schema).parquet(path)
    return Checked(written.drop("problems"), written.filter(F.size("problems") > 0), seen.get["records"], seen.get["problems"])


def feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Pass all track records on with their problems, and report these, one row each."""
    checked = pass_on(table(spark, root, "track_feed"), ingest.track_problems(),
                      os.path.join(new_run_dir(spark, "feed-validation"), "track_feed"))
    return checked.problems.select("user_id", "page", "slot", F.explode("problems").alias("p")).select(
        "user_id", "page", "slot", "p.field", "p.problem", "p.value")


def feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pass all playlist, entry and station records on, and report how many records have each problem."""
    out = new_run_dir(spark, "feed-audit")
    feeds = [("playlist", audit.playlist_problems(), "id"), ("entry", audit.entry_problems(), "id"),
             ("station", audit.station_problems(), "client_id")]
    reports = [audit.problem_counts(pass_on(table(spark, root, f"{feed}_feed"), problems, os.path.join(out, f"{feed}_feed")).problems,
                                    feed, record_id) for feed, problems, record_id in feeds]
    report = reduce(DataFrame.unionByName, reports)
    path = os.path.join(out, "problems")
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def request_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parsed requests; rows without a query string are also written to a quarantine table."""
    from tracklake.sources.requests import parsable, parse_requests

    raw = table(spark, root, "request_log")
    out = new_run_dir(spark, "request-log")
    _, quarantined = parsable(raw)
    quarantined.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    parsed = parse_requests(raw)
    path = os.path.join(out, "requests")
    parsed.write.mode("overwrite").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def artist_cache(spark: SparkSession, root: str) -> DataFrame:
    """First artist id → artist art of its latest track record: the cache art enrichment reads."""
    return ingest.extract_artists(table(spark, root, "track_feed"))


def feed_page_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read exported feed pages into one typed table per feed; list every record with its page and place.

    Unreadable pages are published beside the tables, as they came.
    """
    exported = table(spark, root, "feed_pages")
    tables = {f"{feed}_records": pages.feed_records(exported, feed) for feed in pages.TABLES}
    paths = snapshots.publish_all(tables | {"unreadable_pages": pages.unreadable(exported)},
                                  new_run_dir(spark, "feed-pages"), "scan-0")
    return reduce(DataFrame.unionByName, [
        pages.summary(spark.read.schema(tables[f"{feed}_records"].schema).parquet(paths[f"{feed}_records"]), feed)
        for feed in pages.TABLES])
