"""Removal of byte strings that occur more than once, by a radix sort of suffixes.

Two suffixes matter to each other only through their first `length` bytes. The
sort goes from the most significant digit down and stops there: each pass
groups suffixes by one more digit, and a suffix that is alone leaves. Groups
that are left after the last pass are exactly the repeated strings.

The first passes need only one suffix for a run of neighbours: every string of
`length` bytes holds an anchor chosen by its content, so equal strings have
equal anchors. The digits are the anchor's gram, then all text around it that
its strings reach, and last, where texts differ there, each string in full.
Digits are compared by 64-bit hashes, two of them for each string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import read_raw, saved, unpacked, whole_rows
from tracklake.llm.passages import SEEDS, WINDOWS, bytes_, passage_rows, seed_rows

LENGTH = 400
GRAM = 256


def repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Starts of strings that also start elsewhere: doc, tag, spans (first and last start of each run).

    `docs` comes from ``whole_rows``.
    """
    texts = docs.select("doc", "tag", "text")
    suffixes = texts.mapInArrow(seed_rows(bytes_, length, gram), SEEDS)

    first_digit = suffixes.groupBy("anchor").count().where("count > 1").select("anchor")
    left = saved(suffixes.join(first_digit, "anchor"), "suffixes")

    second_digit = left.groupBy("anchor", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "tag", "first")).alias("sample"))
    split = second_digit.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("split"))
    grouped = saved(
        left.join(second_digit, ["anchor", "context"]).join(split, "anchor", "left")
        .select("anchor", "doc", "tag", "first", "last", (F.col("n") > 1).alias("repeated"),
                (F.col("split").isNotNull() & (F.col("sample") == F.struct("doc", "tag", "first"))).alias("open"))
        .where("repeated or open"), "groups")

    still_open = (grouped.where("open").groupBy("doc", "tag")
                  .agg(F.collect_list(F.struct("anchor", "first", "last")).alias("seeds")))
    strings = saved(texts.join(still_open, ["doc", "tag"]).mapInArrow(passage_rows(bytes_, length), WINDOWS), "strings")
    last_digit = strings.groupBy("anchor", "passage").count().where("count > 1").drop("count")
    repeated = strings.join(last_digit, ["anchor", "passage"])

    return saved(
        grouped.where("repeated").select("doc", "tag", "first", "last")
        .union(repeated.select("doc", "tag", "first", "last"))
        .groupBy("doc", "tag").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "spans")


def _cut(length: int, with_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed, runs, digests = [], [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = text.as_py().encode()
                sizes.append(len(data))
                gone = np.zeros(0, dtype=bool)
                if spans.is_valid:
                    flat = spans.values
                    edge = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(edge, flat.field(0).to_numpy(), 1)
                    np.add.at(edge, flat.field(1).to_numpy() + length, -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    data = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1)))
                digests.append(hashlib.sha256(data).hexdigest())
                if with_text:
                    texts.append(data.decode("utf-8", "ignore"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row")] + [pa.array(texts, pa.string())] * with_text
                + [pa.array(x, pa.int64()) for x in (sizes, removed, runs)] + [pa.array(digests, pa.string())],
                names=["row"] + ["text"] * with_text + ["n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return cut


def cut_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, with_text: bool = True) -> DataFrame:
    """Documents without any string of `length` UTF-8 bytes that also starts anywhere else.

    All copies go, and so do overlapping ones in one text; the input decides,
    not what is left. Returns all rows and columns, with the cut text and
    n_bytes, n_removed, n_spans (removed runs) and kept_sha256, the digest of
    the remaining bytes. Where a cut parts a character, the text leaves its
    remaining bytes out.

    A null text counts as empty, and stays null. Repeated rows are copies of
    each other. Columns named like an added one are replaced. An empty table
    gives an empty table. Without `with_text`, text stays as it was.
    """
    rows = whole_rows(docs)
    spans = repeated_strings(rows, length, gram)
    row = rows.schema["row"].dataType.simpleString()
    out = (rows.join(spans, ["doc", "tag"], "left").select("row", "text", "spans")
           .mapInArrow(_cut(length, with_text), f"row {row}, {'text string, ' if with_text else ''}"
                       "n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
    if with_text:
        out = out.withColumn("text", F.when(F.col("row.text").isNotNull(), F.col("text")))
    return unpacked(out, ["n_bytes", "n_removed", "n_spans", "kept_sha256"], with_text)


def document_strings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document occur elsewhere, and the digest of the rest."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    return cut_repeated_strings(docs, with_text=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
