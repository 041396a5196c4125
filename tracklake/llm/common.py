"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.session import new_run_dir
from tracklake.sources.tables import table_path

SLICE_BYTES = 1 << 20  # text that a task looks at in one go, unless one text is longer
LAST_ID = (1 << 63) - 1  # orders documents without an id after all others
WORD_GAP = r"[\x20\x09-\x0D]+"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` under `root`, with whatever columns its files have."""
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a step's result to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the running step. The
    step's shuffle files are dropped as soon as it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def whole_rows(docs: DataFrame) -> DataFrame:
    """The input row in one column, beside the id used for order, the text and its 64-bit hash.

    Joins use (doc, tag), so rows that repeat an id with another text stay
    apart, and input columns of any name can't clash with those of a step.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"),
        F.xxhash64(text).alias("tag"),
        text.alias("text"),
    )


def unpacked(df: DataFrame, added: list[str], text: bool = False) -> DataFrame:
    """Undo ``whole_rows``: the input columns, then `added`, which replace columns of the same name.

    With `text`, the column text of the step replaces that of the input.
    """
    names = df.schema["row"].dataType.fieldNames()
    old = [
        F.col("text") if text and c == "text" else F.col("row")[c].alias(c)
        for c in names if c not in added
    ]
    return df.select(*old, *added)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a batch as UTF-8, in runs of about `limit` bytes, each with its first row's number."""
    texts, first, size = [], 0, 0
    values = batch.column(column).cast(pa.binary())
    for i in range(len(values)):
        text = values[i].as_py() or b""
        if texts and size + len(text) > limit:
            yield first, texts
            texts, first, size = [], i, 0
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts
