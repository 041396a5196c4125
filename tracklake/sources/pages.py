"""A table of exported feed pages, each one JSON document, read into typed records.

Every record of a page becomes a row of its feed's table, with the page and
its place in it. Fields are read one by one with declared types, so a value
of another type is null and the rest of its record stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tracklake.functions.schemas import table_schema
from tracklake.sources.feeds import FEED_TABLES, camel
from tracklake.sources.mutations import field, with_document

PLACE = ["page_id", "user_id", "page", "slot"]
# Fields that records of any feed may have.
COMMON = "kind string, id string, name string, title string, last_modified_timestamp string, deleted boolean"
TABLES = FEED_TABLES | {"series": "series_feed", "episode": "podcast_episodes"}


def feed_schemas() -> dict[str, StructType]:
    """The record fields of each feed: those of its table, then the common ones that it lacks."""
    schemas = {feed: table_schema(name) for feed, name in TABLES.items()}
    common = StructType.fromDDL(COMMON)
    return {
        feed: StructType([f for f in own if f.name not in PLACE] + [f for f in common if f.name not in own.names])
        for feed, own in schemas.items()
    }


def _value(path: str, t: DataType, doc: str) -> Column:
    """The value at a path of a record, as type `t` with snake_case names."""
    if isinstance(t, StructType):
        parts = [_value(f"{path}.{camel(f.name)}", f.dataType, doc).alias(f.name) for f in t]
        return F.when(field(path, "map<string,variant>", doc).isNotNull(), F.struct(*parts))
    return field(path, t.simpleString(), doc)


def parsed(pages: DataFrame) -> DataFrame:
    """Each page once, with its document as `doc`; null when the body isn't a complete JSON object."""
    pages = with_document(pages.dropDuplicates(["page_id"]), "body")
    is_object = F.try_variant_get("doc", "$", "map<string,variant>").isNotNull()
    return pages.withColumn("doc", F.when(is_object, F.col("doc")))


def unreadable(pages: DataFrame) -> DataFrame:
    """Pages whose body is missing, cut short or no JSON object, as they came."""
    return parsed(pages).filter(F.col("doc").isNull()).drop("doc")


def feed_records(pages: DataFrame, feed: str) -> DataFrame:
    """Records of one feed's readable pages, deleted ones too, in the columns of `feed_schemas`."""
    rows = parsed(pages.filter(F.col("feed") == feed)).select(
        "page_id", "user_id", "page", F.posexplode(field("data.items", "array<variant>")).alias("slot", "record"))
    return rows.select(*PLACE, *[_value(camel(f.name), f.dataType, "record").alias(f.name)
                                 for f in feed_schemas()[feed]])


def summary(records: DataFrame, feed: str) -> DataFrame:
    """What all feeds have in common: place, kind, id, name, parent, change time and whether deleted."""
    own_id = {"series": "series_id", "episode": "episode_id"}.get(feed, "id")
    parent = {"entry": F.col("playlist_id"), "episode": F.col("series_id")}.get(feed, F.lit(None).cast("string"))
    return records.select(
        "page_id", "user_id", F.lit(feed).alias("feed"), "page", "slot", "kind", F.col(own_id).alias("id"),
        F.coalesce("name", "title").alias("name"), parent.alias("parent_id"), "last_modified_timestamp", "deleted")
