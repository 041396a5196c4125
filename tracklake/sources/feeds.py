"""Exported feed pages: JSON documents of change records, read and written.

A page is one JSON object per line: `user_id`, `page`, `kind`, an optional
`nextPageToken` and optional `data.items`, the records in export order.
Record fields use the service's camelCase names (`lastModifiedTimestamp`,
`albumArtRef`, ...). A page without `data` holds no records. Pages are read
with declared schemas derived from the table schemas, never inferred.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tracklake.functions.schemas import table_schema

# Feed kinds and the table their records become.
FEED_TABLES = {"track": "track_feed", "playlist": "playlist_feed", "entry": "entry_feed",
               "station": "station_feed"}
_POSITION = ("user_id", "page", "slot")


def camel(name: str) -> str:
    """snake_case name to the service's camelCase."""
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def snake(name: str) -> str:
    """camelCase name to snake_case."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


def _camel_type(t: DataType) -> DataType:
    if isinstance(t, StructType):
        return StructType([StructField(camel(f.name), _camel_type(f.dataType), True) for f in t])
    if isinstance(t, ArrayType):
        return ArrayType(_camel_type(t.elementType), True)
    return t


def record_schema(kind: str) -> StructType:
    """camelCase schema of one record of a feed kind."""
    table = table_schema(FEED_TABLES[kind])
    return StructType([StructField(camel(f.name), _camel_type(f.dataType), True)
                       for f in table if f.name not in _POSITION])


def page_schema(kind: str) -> StructType:
    """Declared schema of one exported page of a feed kind."""
    return StructType([
        StructField("user_id", table_schema("track_feed")["user_id"].dataType, True),
        StructField("page", table_schema("track_feed")["page"].dataType, True),
        StructField("kind", table_schema("track_feed")["kind"].dataType, True),
        StructField("nextPageToken", table_schema("track_feed")["kind"].dataType, True),
        StructField("data", StructType([StructField("items", ArrayType(record_schema(kind)))])),
    ])


def _to_table(c, t: DataType, field: str):
    """Rebuild a camelCase value as its snake_case table type."""
    if isinstance(t, StructType):
        return F.when(c.isNotNull(), F.struct(*[
            _to_table(c.getField(camel(f.name)), f.dataType, f.name).alias(f.name) for f in t]))
    if isinstance(t, ArrayType) and isinstance(t.elementType, StructType):
        return F.transform(c, lambda x: _to_table(x, t.elementType, field))
    return c


def scan_feed(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Records of exported pages as feed table rows, with page and slot from the export."""
    table = table_schema(FEED_TABLES[kind])
    pages = spark.read.schema(page_schema(kind)).json(path)
    items = pages.select("user_id", "page", F.posexplode("data.items").alias("slot", "r"))
    cols = []
    for f in table:
        if f.name == "slot":
            cols.append(F.col("slot").cast(f.dataType).alias("slot"))
        elif f.name in ("user_id", "page"):
            cols.append(F.col(f.name))
        else:
            cols.append(_to_table(F.col("r").getField(camel(f.name)), f.dataType, f.name)
                        .alias(f.name))
    return items.select(*cols)


def _to_camel(c, t: DataType):
    if isinstance(t, StructType):
        return F.when(c.isNotNull(), F.struct(*[
            _to_camel(c.getField(f.name), f.dataType).alias(camel(f.name)) for f in t]))
    if isinstance(t, ArrayType) and isinstance(t.elementType, StructType):
        return F.transform(c, lambda x: _to_camel(x, t.elementType))
    return c


def export_feed(records: DataFrame, path: str, kind: str) -> str:
    """Write feed table rows as JSON pages, one line per (user, page), records by slot.

    A page holds at most one export page of records (the service pages by
    1,000 or 20,000), so collecting a page into one row is bounded.
    """
    table = table_schema(FEED_TABLES[kind])
    rec = F.struct(*[_to_camel(F.col(f.name), f.dataType).alias(camel(f.name))
                     for f in table if f.name not in _POSITION])
    pages = records.groupBy("user_id", "page").agg(
        F.sort_array(F.collect_list(F.struct(F.col("slot"), rec.alias("r")))).alias("_items"))
    out = pages.select("user_id", "page", F.lit(f"sj#{kind}List").alias("kind"),
                       F.struct(F.transform("_items", lambda x: x["r"]).alias("items")).alias("data"))
    out.write.mode("overwrite").json(path)
    return path


def unknown_fields(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Record fields in exported pages that the declared record schema does not know.

    Records are read as raw JSON text, so nothing is dropped on the way; each
    unknown key gives one (user_id, page, slot, field, 'unknown', value) row.
    """
    known = F.array(*[F.lit(f.name) for f in record_schema(kind)])
    pages = spark.read.schema(
        "user_id bigint, page bigint, data struct<items:array<string>>").json(path)
    items = pages.select("user_id", "page", F.posexplode("data.items").alias("slot", "raw"))
    keys = F.filter(F.json_object_keys("raw"), lambda k: ~F.array_contains(known, k))
    found = items.select("user_id", "page", F.col("slot").cast("int").alias("slot"), "raw",
                         F.explode(keys).alias("field"))
    return found.select(
        "user_id", "page", "slot", "field", F.lit("unknown").alias("problem"),
        F.expr("get_json_object(raw, concat('$.', field))").alias("value"))
