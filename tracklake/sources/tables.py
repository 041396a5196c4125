"""Scans of the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.schemas import table_schema


def table_path(root: str, name: str) -> str:
    """Path of table `name` under `root`."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root` as Parquet with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(table_path(root, name))


def stream_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, one file as a glob of itself."""
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"[{tail[0]}]{tail[1:]}")
    return path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table `name` under `root` as a Parquet file stream with its declared schema."""
    reader = spark.readStream.schema(table_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table_path(root, name)))
