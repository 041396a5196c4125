"""Document fingerprints: bottom-k sketches of hashed word shingles.

A sketch holds the k smallest hashes of a text's shingles. Sketches of parts
merge into that of the whole, and estimate how alike two texts are, how much
of one the other holds, and how many distinct shingles there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.common import LAST_ID, read_raw

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE = 5
SIZE = 128


def smallest(hashes: Column, k: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def with_sketch(df: DataFrame, text: str, name: str, k: int = SIZE, shingle: int = SHINGLE) -> DataFrame:
    """Add the sketch of a text column, an ascending list of at most k hashes.

    A text of fewer words than a shingle counts as one shingle; one without
    words (or null) has an empty sketch.
    """
    words, n = F.col("_words"), F.size("_words")
    hashes = F.transform(F.sequence(F.lit(0), F.greatest(n - shingle, F.lit(0))),
                         lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(shingle)]))
    empty = F.array().cast("array<bigint>")
    return (df.withColumn("_words", F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)))
            .withColumn(name, F.when(n > 0, smallest(hashes, k)).otherwise(empty)).drop("_words"))


def merged(a: Column, b: Column, k: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return smallest(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 if both have none."""
    both = merged(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) > 0, common / F.size(both)).otherwise(F.lit(1.0))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles, exact below k."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if it has none."""
    share = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k) / distinct_shingles(a, k)
    return F.when(F.size(a) > 0, F.least(share, F.lit(1.0))).otherwise(F.lit(1.0))


def as_text(sketch: Column) -> Column:
    """A sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add a struct `next`: these columns of the next row by (doc, tag); after the last row comes the first.

    Rows are dealt to runs of neighbours, about equally many to each, and each
    run is put in order on its own. Rows that share an id are spread by their
    tag. The last row of a run takes the first of the next run, found among one
    row per run; there are as many runs as shuffle partitions.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / parts for i in range(1, parts)]
    bounds = F.lit((docs.agg(F.percentile_approx("doc", cuts)).first()[0] if cuts else None) or [LAST_ID])
    before, here = (F.size(F.filter(bounds, test)) for test in (lambda b: b < F.col("doc"), lambda b: b == F.col("doc")))
    rows = docs.withColumn("run", before + F.floor(F.col("tag") / 2.0**32 * (here + 1)))
    by = Window.partitionBy("run").orderBy("doc", "tag")
    heads = (rows.select("run", "doc", "tag", *columns).withColumn("place", F.row_number().over(by)).where("place = 1")
             .select("run", F.struct(*columns).alias("head")))
    order = Window.orderBy("run")
    links = heads.select("run").select(
        F.col("run").alias("before"),
        F.coalesce(F.lead("run").over(order), F.first("run").over(order)).alias("run"))
    after = links.join(heads, "run").select(F.col("before").alias("run"), "head")
    return (rows.withColumn("next", F.lead(F.struct(*columns)).over(by)).join(after, "run")
            .withColumn("next", F.coalesce("next", "head")).drop("run", "head"))


def compared(docs: DataFrame, k: int = SIZE) -> DataFrame:
    """Fingerprint each document, an edited version of it, and compare both and its successor.

    The edited text has its last half, rounded down, replaced by as many
    characters from the start of the next document by doc_id. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next, one row for each input row. A null text counts as empty, a null
    id as the largest; rows that repeat an id follow each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"),
                       F.crc32(text.cast("binary")).alias("tag"), text.alias("text"))
    rows = with_next(with_sketch(rows, "text", "sketch", k), ["text", "sketch"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    rows = rows.select(
        "doc_id", n.cast("long").alias("n_chars"), "sketch", F.col("next.sketch").alias("next_sketch"),
        F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half)).alias("edited"))
    rows = with_sketch(rows, "edited", "edited_sketch", k)
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and see how it follows an edit."""
    return compared(read_raw(spark, root, "documents").select("doc_id", "text"))
