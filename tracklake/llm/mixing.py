"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equal length. The mix is a row of slots, one block each. Slot numbers map to
golden-ratio points in [0, 1), and the sources' cumulative shares tell whose
slot a point is. So every stretch of the mix, not only the whole, holds the
sources close to their weights. A source's n-th slot takes its n-th block, and
starts over at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.common import read_raw, saved, unpacked, whole_rows

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK = 64  # words
BUCKETS = 1024  # parts in which a source's documents are put in order
CHUNK = 1 << 16  # slots that are ranked together
PERIOD = 1 << 31
STEP = 1327217885  # odd, and PERIOD over the golden ratio
SPARE = 6  # slots by which a source can lag behind its share


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, max_passes: float = MAX_PASSES) -> list[float]:
    """Share the total size by weight; what a source can't fill in `max_passes` goes to the others.

    Weights repeat over the sources, which are given in their order.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    limit = [max_passes * s for s in sizes]
    left, open_ = float(sum(sizes)), sum(weight)
    out = [0.0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: limit[i] / weight[i]):
        out[i] = min(float(limit[i]), left * weight[i] / open_)
        left, open_ = left - out[i], open_ - weight[i]
    return out


def _sources(sized: DataFrame, block: int, weights: tuple[float, ...], max_passes: int) -> list[dict]:
    """What the mix takes from each source: `slots` blocks, of the last one only `cut` words.

    One row per source comes to the driver, as weights are set source by source.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    out = []
    for number, (r, target) in enumerate(zip(rows, targets([r.size for r in rows], weights, max_passes))):
        passes, rest = divmod(min(round(target), max_passes * r.size), max(1, r.size))
        blocks, more = math.ceil(r.size / block), math.ceil(rest / block)
        out.append({"number": number, "source": r.source, "source_size": r.size, "target": target, "blocks": blocks,
                    "slots": passes * blocks + more, "cut": rest - (more - 1) * block if more else block})
    return out


def schedule(spark: SparkSession, slots: list[int]) -> DataFrame:
    """slot, number (of the source) and rank (among the source's slots), until each source has its slots."""
    total = sum(slots)
    length = total + math.ceil(total * SPARE / min((s for s in slots if s), default=1)) if total else 0
    bounds = [sum(slots[:i + 1]) / total for i in range(len(slots) - 1)] if total else []
    point = F.pmod(F.pmod(F.col("slot"), F.lit(PERIOD)) * STEP, F.lit(PERIOD)) / PERIOD
    bounds_ = F.array(*map(F.lit, bounds)).cast("array<double>")
    rows = (spark.range(length).withColumnRenamed("id", "slot").withColumn("point", point)
            .withColumn("number", F.size(F.filter(bounds_, lambda b: b <= F.col("point"))))
            .withColumn("chunk", F.floor(F.col("slot") / CHUNK)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    base = rows.groupBy("number", "chunk").count().select(
        "number", "chunk", F.coalesce(F.sum("count").over(before.partitionBy("number").orderBy("chunk")), F.lit(0)).alias("base"))
    inner = F.row_number().over(Window.partitionBy("number", "chunk").orderBy("slot")) - 1
    wanted = F.array(*map(F.lit, slots)).cast("array<bigint>")
    return (rows.withColumn("inner", inner).join(base, ["number", "chunk"])
            .select("slot", "number", (F.col("base") + F.col("inner")).alias("rank"))
            .where(F.col("rank") < F.get(wanted, F.col("number"))))


def _laid_out(sized: DataFrame, block: int) -> DataFrame:
    """The blocks of each source: uid, number, block, and the words first to last of it that are the document's.

    Documents are shuffled by a hash, and their places summed up in two steps,
    so that a large source spreads over many tasks.
    """
    keyed = sized.withColumn("key", F.xxhash64("doc", "tag")).withColumn("bucket", F.pmod("key", F.lit(BUCKETS)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    base = keyed.groupBy("number", "bucket").agg(F.sum("size").alias("n")).select(
        "number", "bucket", F.coalesce(F.sum("n").over(before.partitionBy("number").orderBy("bucket")), F.lit(0)).alias("base"))
    inner = F.sum("size").over(before.partitionBy("number", "bucket").orderBy("key", "doc", "tag", "uid"))
    placed = (keyed.withColumn("inner", F.coalesce(inner, F.lit(0))).join(base, ["number", "bucket"]).where("size > 0")
              .select("uid", "number", "size", (F.col("base") + F.col("inner")).alias("begin")))
    return placed.selectExpr(
        "uid", "number", "begin", "begin + size as end",
        f"explode(sequence(begin div {block}, (begin + size - 1) div {block})) as block",
    ).selectExpr("uid", "number", "block", f"greatest(begin - block * {block}, 0) as first",
                 f"least(end - block * {block}, {block}) as last")


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
          block: int = BLOCK, with_text: bool = True) -> DataFrame:
    """All rows and columns with size, source_size, target and taken, in words.

    Sources take the weights in code-point order, null last. target is that of
    the row's source, taken the words that the mix takes from the document,
    repeats counted: whole passes, then perhaps its first words once more. No
    document is taken more than `max_passes` times. The order of documents
    depends on their ids and texts alone, so reruns agree.

    A null text has size 0. Rows that repeat an id are documents of their own.
    Input columns named like an added one are replaced. An empty table gives an
    empty table. Without `with_text`, the column text is left out.
    """
    rows = whole_rows(docs).select(
        F.col("row") if with_text else F.col("row").dropFields("text").alias("row"), "doc", "tag",
        F.col("row.source").cast("string").alias("source"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
    rows = saved(rows.withColumn("uid", F.monotonically_increasing_id()), "sized")
    facts = _sources(rows, block, weights, max_passes)
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [tuple(f.values()) for f in facts],
        "number int, name string, source_size long, target double, blocks long, slots long, cut long")

    sized = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).select("uid", "doc", "tag", "size", "number")
    visits = (schedule(spark, [f["slots"] for f in facts]).join(sources, "number")
              .selectExpr("number", "rank % blocks as block", "if(rank = slots - 1, cut, null) as cut")
              .groupBy("number", "block")
              .agg(F.count_if(F.col("cut").isNull()).alias("whole"), F.coalesce(F.max("cut"), F.lit(0)).alias("cut")))
    taken = (_laid_out(sized, block).join(visits, ["number", "block"])
             .groupBy("uid").agg(F.expr("sum(whole * (last - first) + greatest(least(last, cut) - first, 0))").alias("taken")))
    out = (rows.join(taken, "uid", "left").join(sources, F.col("source").eqNullSafe(F.col("name")))
           .select("row", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
    return unpacked(out, ["size", "source_size", "target", "taken"])


def drawn(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix as documents: each one as often as it is taken, the last time perhaps only its first words."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), "doc_id", "text", "source")
    rows = mixed(packed, weights, max_passes).where("taken > 0")
    copies = rows.select("whole", "size", F.explode(F.expr(
        "transform(sequence(0, (taken - 1) div size), i -> least(size, taken - i * size))")).alias("words"))
    text = F.when(F.col("words") == F.col("size"), F.col("whole.text")).otherwise(
        F.array_join(F.slice(F.regexp_extract_all("whole.text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("words").cast("int")), " "))
    return copies.select(*[text.alias(c) if c == "text" else F.col("whole")[c].alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text", "source")
    return mixed(docs, with_text=False).select("doc_id", "size", "source_size", "target", "taken")
