"""Removal of passages that an earlier document already has.

Seed and extend: every passage of `length` words holds an anchor, a short gram
chosen by its content alone. Documents are joined on their anchors. A match is
then extended both ways from the anchor: first to everything around it that
the anchor speaks for, which settles whole copies in one comparison, and,
where the surroundings differ, to each passage of `length` words. What is
covered forms the maximal repeats, which are cut from the later document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import read_raw, saved, unpacked, whole_rows
from tracklake.llm.passages import SEEDS, WINDOWS, passage_rows, seed_rows, words

LENGTH = 13
GRAM = 5


def repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Passage starts to cut, per document: doc, tag, spans (first and last start of each run).

    `docs` comes from ``whole_rows``. A passage counts as repeated if a
    document with a smaller id has it too.
    """
    texts = docs.select("doc", "tag", "text")
    seeds = texts.mapInArrow(seed_rows(words, length, gram), SEEDS)
    shared = (seeds.groupBy("anchor").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi"))
              .where("lo < hi").select("anchor"))
    live = saved(seeds.join(shared, "anchor"), "seeds")

    owners = live.groupBy("anchor", "context").agg(F.min("doc").alias("owner"))
    mixed = owners.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("mixed"))
    judged = saved(
        live.join(owners, ["anchor", "context"]).join(mixed, "anchor", "left")
        .where("doc > owner or mixed")
        .select("anchor", "doc", "tag", "first", "last", F.expr("doc > owner").alias("copied")),
        "matches")

    unsettled = (judged.where("not copied").groupBy("doc", "tag")
                 .agg(F.collect_list(F.struct("anchor", "first", "last")).alias("seeds")))
    passages = saved(texts.join(unsettled, ["doc", "tag"])
                     .mapInArrow(passage_rows(words, length), WINDOWS), "passages")
    earliest = (passages.groupBy("anchor", "passage").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi"))
                .where("lo < hi").drop("hi"))
    repeated = passages.join(earliest, ["anchor", "passage"]).where("doc > lo")

    return saved(
        judged.where("copied").select("doc", "tag", "first", "last")
        .union(repeated.select("doc", "tag", "first", "last"))
        .groupBy("doc", "tag").agg(F.collect_list(F.struct("first", "last")).alias("spans")),
        "spans")


def _cut(length: int, with_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed, digests = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                text = text.as_py()
                words = text.encode().split()
                gone = 0
                if spans.is_valid:
                    flat = spans.values
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edge, flat.field(0).to_numpy(), 1)
                    np.add.at(edge, flat.field(1).to_numpy() + length, -1)
                    keep = np.cumsum(edge)[:-1] == 0
                    gone = len(words) - int(keep.sum())
                sizes.append(len(words))
                if gone:
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(gone)
                kept = b" ".join(words)
                digests.append(hashlib.sha256(kept).hexdigest())
                if with_text:
                    texts.append(kept.decode() if gone else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row")] + [pa.array(texts, pa.string())] * with_text
                + [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=["row"] + ["text"] * with_text + ["n_words", "n_removed", "kept_sha256"])
    return cut


def cut_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, with_text: bool = True) -> DataFrame:
    """Documents without the passages that a document with a smaller doc_id already has.

    Every word goes that lies in `length` consecutive words which also occur
    in a document with a smaller id; the input decides, not what is left.
    Returns all rows and columns, with the cut text (the words joined by one
    space; untouched texts stay as they are) and n_words, n_removed and
    kept_sha256 (of the kept words joined by one space).

    A null text counts as empty, and stays null. A null id counts as the
    largest. Rows that repeat an id don't count as copies of each other.
    Columns named like an added one are replaced. An empty table gives an
    empty table. Without `with_text`, text stays as it was.
    """
    rows = whole_rows(docs)
    spans = repeated_passages(rows, length, gram)
    row = rows.schema["row"].dataType.simpleString()
    out = (rows.join(spans, ["doc", "tag"], "left").select("row", "text", "spans")
           .mapInArrow(_cut(length, with_text),
                       f"row {row}, {'text string, ' if with_text else ''}n_words long, n_removed long, kept_sha256 string"))
    if with_text:
        out = out.withColumn("text", F.when(F.col("row.text").isNotNull(), F.col("text")))
    return unpacked(out, ["n_words", "n_removed", "kept_sha256"], with_text)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, and the digest of the rest."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    return cut_repeats(docs, with_text=False).select("doc_id", "n_words", "n_removed", "kept_sha256")
