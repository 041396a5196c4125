"""Ordered lists, top-k and last-record-wins, written to survive skewed groups.

A group here is usually one user. One user may hold a large share of a table,
so no helper puts a whole group into one task:

* `top_rows` keeps the first n rows per group with a ranking window; Spark
  plans it with a per-partition group limit before the shuffle, so a hot group
  sends at most n rows per input partition.
* `number_rows` numbers every row of a group. Ordinary groups use a plain
  window; groups above a size threshold use a global range sort instead:
  their rows land in many range partitions, each numbered locally, and a
  small table of per-partition counts turns local numbers into group
  positions.
* `latest` keeps the last record per key with `max_by`, which Spark
  aggregates partially on the map side before shuffling.
* `block_counts` and `with_blocks` cut large groups into blocks, so that a
  join on the group's key can be made on (key, block) instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.session import work_dir

ColumnLike = str | Column


def _cols(cs: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def top_rows(df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike], n: int,
             name: str = "pos") -> DataFrame:
    """The first n rows per group of `by` in `order`, numbered `name` from 1."""
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


# Groups with more rows than this are numbered with the range-sorted path.
SPLIT_ABOVE = 1_000_000


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike],
                name: str = "pos", split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Number all rows of each group of `by` from 1 in `order`.

    `order` should end in a unique key so that positions are reproducible.
    Groups up to `split_above` rows are numbered by a plain window per
    group. Larger groups, such as one user holding a large share of a
    table, are numbered by `_number_hot_rows`, which spreads a group over
    many tasks. One small job finds out whether any group is that large.
    """
    keys = list(by)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    hot = sizes.filter(F.col("_size") > split_above).select(*keys)
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    if hot.limit(1).count() == 0:
        return df.withColumn(name, F.row_number().over(w))
    small = df.join(hot, keys, "left_anti").withColumn(name, F.row_number().over(w))
    big = _number_hot_rows(df.join(hot, keys, "left_semi"), keys, order, name)
    return small.unionByName(big.select(*small.columns))


def _number_hot_rows(df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike],
                     name: str) -> DataFrame:
    """Number rows of large groups with a global range sort.

    The rows are range-sorted on (by, order) and materialized once with a
    reliable checkpoint, so both the counting pass and the numbering pass see
    the same partitions even when a task is retried. Within a range partition
    a group's rows are contiguous, and monotonically_increasing_id numbers
    them consecutively; the per-(partition, group) counts, prefix-summed over
    the partitions of a group, give each partition's offset. That table has at
    most one row per partition and group, and adaptive execution broadcasts
    it when its measured size allows.
    """
    work_dir(df.sparkSession)
    keys = list(by)
    ordered = df.orderBy(*_cols(keys), *_cols(order))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint(eager=True)
    spans = tagged.groupBy("_part", *keys).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*keys).orderBy("_part")
    spans = spans.select(
        F.col("_part").alias("_s_part"),
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        "_first",
        (F.sum("_n").over(before) - F.col("_n")).alias("_before"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [tagged["_part"] == spans["_s_part"]]
        + [tagged[k].eqNullSafe(spans[f"_s_{k}"]) for k in keys],
    )
    pos = (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast("int")
    return tagged.join(spans, cond).select(*df.columns, pos.alias(name))


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """One row per `keys`: the row with the greatest `order` tuple, all columns kept."""
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")


def block_counts(df: DataFrame, by: Sequence[str], rows: int) -> DataFrame:
    """Number of blocks of about `rows` rows, for groups of `by` that need more than one.

    The result has at most one row for every `rows` rows of `df`.
    """
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(rows)).cast("int")
    return df.groupBy(*by).agg(blocks.alias("_blocks")).filter(F.col("_blocks") > 1)


def with_blocks(df: DataFrame, counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `_blocks`, the number of blocks of each row's group; 1 for groups not in `counts`."""
    return df.join(counts, list(by), "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))


def block_of(key: ColumnLike) -> Column:
    """The block, from 0, of a row with this key inside a group of `_blocks` blocks."""
    return F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int")
