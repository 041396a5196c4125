"""Positions from the skew-safe numbering equal a plain window, however the rows are split."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tracklake.operators.ordering import latest, number_rows, top_rows


def _hot_group_rows(spark):
    # One hot group holds most rows; a few small groups and a null group around it.
    rows = [(1, f"s{i:05d}", i % 7) for i in range(3000)]
    rows += [(2, f"s{i:05d}", i % 3) for i in range(40)]
    rows += [(None, f"n{i}", 0) for i in range(5)]
    rows += [(3, "dup", 1), (3, "dup", 1)]
    return spark.createDataFrame(rows, "g bigint, k string, v int")


def test_number_rows_matches_window_across_many_partitions(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = _hot_group_rows(spark).repartition(7)
        # Groups over 100 rows take the range-sorted path, the others a window.
        got = number_rows(df, ["g"], [F.col("v").desc(), F.col("k")], split_above=100)
        w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k"))
        want = df.withColumn("pos", F.row_number().over(w))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        hot_parts = got.filter(F.col("g") == 1).select(F.spark_partition_id()).distinct().count()
        assert hot_parts > 1
        assert got.filter(F.col("g") == 1).agg(F.max("pos")).first()[0] == 3000
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_number_rows_window_path_for_small_groups(spark):
    df = _hot_group_rows(spark)
    got = number_rows(df, ["g"], [F.col("k")])
    w = Window.partitionBy("g").orderBy(F.col("k"))
    want = df.withColumn("pos", F.row_number().over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_top_rows_keeps_first_n_per_group(spark):
    df = _hot_group_rows(spark)
    got = top_rows(df, ["g"], [F.col("k")], 3)
    assert got.filter(F.col("g") == 1).orderBy("pos").select("k").collect() == [
        ("s00000",), ("s00001",), ("s00002",)]
    assert got.groupBy("g").count().filter(F.col("count") > 3).count() == 0


def test_latest_takes_greatest_order_with_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, 9, "a"), (1, 5, 1, "b"), (1, 5, 2, "c"), (2, None, 1, "d")],
        "key int, mod bigint, slot int, v string")
    got = {r["key"]: r["v"] for r in latest(df, ["key"], ["mod", "slot"]).collect()}
    assert got == {1: "c", 2: "d"}
