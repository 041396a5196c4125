"""Checks of raw playlist, playlist entry and station records.

Each function gives a column with the problems of a record, so a check can be
made while the record is passed on. Deleted records are checked for their
modification time only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.exprs import is_int_text
from tracklake.operators.ingest import is_deleted

SEED_IDS = ["track_locker_id", "track_id", "artist_id", "album_id", "genre_id", "playlist_share_token", "curated_station_id"]
LUCKY_SEED = 6


def _found(cond: Column, field: str, problem: str) -> Column:
    return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(problem).alias("problem")))


def _given(field: str) -> list[Column]:
    return [_found(F.col(field).isNull(), field, "missing"), _found(F.col(field).rlike(r"^\s*$"), field, "blank")]


def _integer(field: str) -> Column:
    return _found(~is_int_text(field), field, "mistyped")


def _one_of(field: str, *values: str) -> Column:
    return _found(~F.col(field).isin(*values), field, "out_of_range")


def _problems(checks: list[Column]) -> Column:
    changed = _found(~F.coalesce(is_int_text("last_modified_timestamp"), F.lit(False)), "last_modified_timestamp", "mistyped")
    live = [F.when(~is_deleted(), c) for c in checks]
    return F.filter(F.array(changed, *live), lambda p: p.isNotNull())


def playlist_problems() -> Column:
    return _problems([*_given("name"), *_given("share_token"), _integer("creation_timestamp"), _integer("recent_timestamp"),
                      _one_of("type", "MAGIC", "SHARED", "USER_GENERATED"), _one_of("share_state", "PRIVATE", "PUBLIC")])


def entry_problems() -> Column:
    return _problems([*_given("client_id"), *_given("track_id"), _integer("creation_timestamp"), _integer("absolute_position")])


def station_problems() -> Column:
    """A station has one seed, which names one thing; a lucky one names none."""
    kind = F.col("seed.seed_type")
    ids = sum((F.col(f"seed.{c}").isNotNull().cast("int") for c in SEED_IDS), F.lit(0))
    wanted = F.when(kind == LUCKY_SEED, 0).otherwise(1)
    return _problems([*_given("name"), _integer("recent_timestamp"), _found(kind.isNull(), "seed", "missing"),
                      _found(ids != wanted, "seed", "out_of_range")])


def problem_counts(problems: DataFrame, feed: str, record_id: str) -> DataFrame:
    """How many records of a feed have each problem, by user and record id; `problems` lists those of each record."""
    return problems.select("user_id", F.col(record_id).alias("record_id"), F.explode("problems").alias("p")).groupBy(
        F.lit(feed).alias("feed"), "user_id", "record_id", F.col("p.field").alias("field"), F.col("p.problem").alias("problem")
    ).agg(F.count(F.lit(1)).alias("n_records"))
