"""Snapshot tables: write a new version, then publish it.

A table lives in a folder with one sub-folder per written version. The tables
of one parent folder share a small `published` log, so versions that belong
together are published by one record: all of them or none. Readers follow the newest published snapshot, so a reader
never sees a half-written version and a snapshot is never overwritten while
it is being read. Streaming batches name their snapshot after the batch id,
which makes a replayed batch easy to recognise and skip.

Tables that many small batches change are kept in buckets of their key. A batch
writes the buckets that it touches; its record in the log names the current
files of every bucket, most of them written by earlier batches.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = ("table_name string, snapshot string, path string, published_at timestamp, batch_id bigint, "
               "buckets map<int,string>, n_buckets int")
BUCKET = "bucket"
# How many buckets a folder's tables get with their first snapshot. A bucket should
# hold a few GB; small tables want few, as each bucket is a file at least.
BUCKETS_SETTING, BUCKETS = "spark.tracklake.buckets", 32


def bucket_count(spark: SparkSession, out_dir: str) -> int:
    """Number of buckets of the tables in a folder: as recorded, else as the session says."""
    log = _whole_log(spark, os.path.join(out_dir, "any")).agg(F.max("n_buckets")).first()[0]
    return log or int(spark.conf.get(BUCKETS_SETTING, str(BUCKETS)))


def bucket_of(key: str, n: int) -> Column:
    """Bucket of a row by its key, 0 to n - 1."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def buckets_in(rows: DataFrame, key: str, n: int) -> list[int]:
    """The buckets that the rows belong to: at most n small numbers."""
    return sorted(r[0] for r in rows.select(bucket_of(key, n)).distinct().collect())


def _log_path(table_dir: str) -> str:
    return os.path.join(os.path.dirname(table_dir), "published")


def _whole_log(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(_log_path(table_dir))
    except AnalysisException:
        return spark.createDataFrame([], _LOG_SCHEMA)


def published_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's log of published snapshots; empty before the first."""
    return _whole_log(spark, table_dir).filter(F.col("table_name") == os.path.basename(table_dir))


def write_snapshot(df: DataFrame, table_dir: str, snapshot: str) -> str:
    """Write df as snapshot `snapshot` of the table without publishing it yet.

    Each attempt has a folder of its own, so a repeated one never touches
    files that a reader may follow. Rows with a column `bucket` go into a
    folder for each bucket, a large one in several files.
    """
    path = os.path.join(table_dir, "snapshots", f"{snapshot}-{uuid.uuid4().hex}")
    if BUCKET in df.columns:
        df.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
    else:
        df.write.parquet(path)
    return path


def mark_published(spark: SparkSession, paths: dict[str, str], snapshot: str,
                   batch_id: int | None = None, buckets: dict[str, dict[int, str]] | None = None,
                   n_buckets: int | None = None) -> None:
    """Record written snapshots, by table folder, as the newest versions of their tables.

    `buckets` names the files of each bucket, for tables that are kept in buckets.

    The folders have one parent. All entries go into one file, which appears at once.
    """
    now = dt.datetime.now(dt.timezone.utc)
    entries = spark.createDataFrame(
        [(os.path.basename(d), snapshot, path, now, batch_id, (buckets or {}).get(d), n_buckets) for d, path in paths.items()], _LOG_SCHEMA
    )
    entries.coalesce(1).write.mode("append").parquet(_log_path(next(iter(paths))))


def publish_all(tables: dict[str, DataFrame], out_dir: str, snapshot: str,
                batch_id: int | None = None) -> dict[str, str]:
    """Write tables, by name, as snapshot `snapshot`, then publish them together; return their paths."""
    paths = {name: write_snapshot(df, os.path.join(out_dir, name), snapshot) for name, df in tables.items()}
    spark = next(iter(tables.values())).sparkSession
    mark_published(spark, {os.path.join(out_dir, name): path for name, path in paths.items()}, snapshot, batch_id)
    return paths


def publish(df: DataFrame, table_dir: str, snapshot: str, batch_id: int | None = None) -> str:
    """Write df as snapshot `snapshot` of the table, then record it as published."""
    out_dir, name = os.path.split(table_dir)
    return publish_all({name: df}, out_dir, snapshot, batch_id)[name]


def publish_buckets(tables: dict[str, tuple[DataFrame, str, list[int]]], out_dir: str, snapshot: str,
                    batch_id: int | None = None, whole: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Write the touched buckets of tables, then publish them together; return the new folders.

    Each table comes with its key and touched buckets, and with all their rows.
    Its other buckets keep their files. Of a table that isn't kept in buckets
    yet, all rows must be given. Tables in `whole` are published beside them,
    without buckets.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    n = bucket_count(spark, out_dir)
    paths = {os.path.join(out_dir, name): write_snapshot(df, os.path.join(out_dir, name), snapshot)
             for name, df in (whole or {}).items()}
    files = {}
    for name, (df, key, touched) in tables.items():
        table_dir = os.path.join(out_dir, name)
        last = _newest(spark, table_dir)
        kept = {b: f for b, f in ((last and last["buckets"]) or {}).items() if b not in touched}
        path = write_snapshot(df.withColumn(BUCKET, bucket_of(key, n)), table_dir, snapshot)
        written = spark.read.schema(f"{BUCKET} int").parquet(path).distinct().collect()
        paths[table_dir] = path
        files[table_dir] = kept | {r[0]: os.path.join(path, f"{BUCKET}={r[0]}") for r in written}
    mark_published(spark, paths, snapshot, batch_id, files, n)
    return {os.path.basename(d): path for d, path in paths.items()}


def _newest(spark: SparkSession, table_dir: str) -> Row | None:
    """The log's record of the newest published snapshot."""
    return published_log(spark, table_dir).orderBy(F.col("published_at").desc(), F.col("snapshot").desc()).first()


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest published snapshot, or None before the first publish.

    That of a table in buckets holds only those that the snapshot changed.
    """
    last = _newest(spark, table_dir)
    return last["path"] if last else None


def read_current(spark: SparkSession, table_dir: str, schema, touched: list[int] | None = None) -> DataFrame:
    """The newest published version of a table, or an empty frame of `schema`.

    With `touched`, only these buckets are read, if the table is kept in buckets.
    """
    last = _newest(spark, table_dir)
    if last is None:
        return spark.createDataFrame([], schema)
    if last["buckets"] is None:
        return spark.read.schema(schema).parquet(last["path"])
    files = [f for b, f in sorted(last["buckets"].items()) if touched is None or b in touched]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def published_batches(spark: SparkSession, table_dir: str) -> set[int]:
    """Batch ids already published: bounded by the number of batches, not by data."""
    rows = published_log(spark, table_dir).filter(F.col("batch_id").isNotNull()).select("batch_id")
    return {r["batch_id"] for r in rows.distinct().collect()}
