"""Search jobs: local searches with example queries, and searches of every logged request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import search
from tracklake.plans.common import table
from tracklake.sources.requests import parse_requests

TRACK_QUERY = "hollow"
ARTIST_QUERY = "mosaic"
ALBUM_QUERY = "rumor"


def parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request log decoded into actions, ids and parameters."""
    return parse_requests(table(spark, root, "request_log"))


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged search requests, once per request_id, with the decoded query as q."""
    parsed = parsed_requests(spark, root).filter(F.col("path") == "search")
    return parsed.dropDuplicates(["request_id"]).select(
        "request_id", "user_id", F.col("query").alias("q"))


def search_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first 10 songs matching the example track query."""
    return search.search_tracks(table(spark, root, "song_catalog"), TRACK_QUERY)


def search_artists(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first 10 artists matching the example artist query."""
    return search.search_artists(table(spark, root, "song_catalog"), ARTIST_QUERY)


def search_albums(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first 10 albums matching the example album query."""
    return search.search_albums(table(spark, root, "song_catalog"), ALBUM_QUERY)


def search_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's last 10 non-empty searches."""
    return search.search_history(parsed_requests(spark, root))


def catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """Store hits of every logged search query."""
    queries = search_requests(spark, root).select(F.col("q").alias("query"))
    return search.catalog_search(table(spark, root, "store_tracks"), queries)


def federated_search(spark: SparkSession, root: str) -> DataFrame:
    """Local, then store hits of every logged search request."""
    return search.federated_search(table(spark, root, "song_catalog"),
                                   table(spark, root, "store_tracks"),
                                   search_requests(spark, root))
