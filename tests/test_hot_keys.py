"""Joins that cut large groups into blocks give the same rows, however small the blocks are."""

from functools import partial
from hashlib import md5
from itertools import combinations
from tracklake.operators import  search


def test_names_with_a_common_word_in_many_blocks(spark):
    titles = ["The Sea", "the sea the sea", "Sea of the Moon", "Moon", "THE", "", None, "...", "sea-moon"] * 3
    store = spark.createDataFrame(
        [(f"T{i:02}", title, f"B{i % 4}", "The Album", ["A1"] if i % 5 else [], "The Sea Moon")
         for i, title in enumerate(titles)],
        "store_id string, title string, album_id string, album string, artist_id array<string>, artist string")
    queries = spark.createDataFrame([("the",), ("the",), ("Sea THE",), ("moon sea",), ("the whale",), ("?",), (None,)],
                                    "query string")

    def words(text):
        return set("".join(ch if ch.isalnum() else " " for ch in text.lower()).split())

    items = [(r["type"], r["id"], r["name"]) for r in search.store_items(store).collect() if r["name"] is not None]
    want = set()
    for query in ("the", "Sea THE", "moon sea", "the whale"):
        for kind in ("track", "album", "artist"):
            hits = sorted((len(name), i, name) for k, i, name in items if k == kind and words(query) <= words(name))
            want |= {(query, kind, pos, i, name) for pos, (_, i, name) in enumerate(hits[:5], 1)}
    for block in (1, 4, 1000):
        got = [tuple(r) for r in search.catalog_search(store, queries, 5, block).collect()]
        assert len(got) == len(want) and set(got) == want


def test_local_hits_are_cut_before_they_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(search, "contains_join", partial(search.contains_join, index_above=100))
    songs = spark.range(300).selectExpr(
        "1L as user_id", "concat('s', id) as song_id", "concat('Moon ', id % 60) as artist", "'Sea' as album",
        "cast(null as string) as album_artist", "concat('Moon ', id % 150) as display_name", "id").drop("id")
    asked = spark.createDataFrame([(1, "moon"), (1, "sea"), (2, "moon")], "user_id bigint, q string")
    hits = search.local_hits(songs.unionByName(songs.limit(1)), asked, 5)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        plan = hits._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any("dense_rank(" in line and "Partial" in line for line in limits), limits
    got = {(r["q"], r["section"], r["pos"]): (r["name"], r["id"]) for r in hits.collect()}
    names = sorted({f"Moon {i}" for i in range(60)})[:5]
    tracks = sorted([(f"Moon {i % 150}", f"s{i}") for i in range(300)] + [("Moon 0", "s0")])[:5]
    assert got == {("moon", "artists", i + 1): (name, None) for i, name in enumerate(names)} | {
        ("moon", "tracks", i + 1): t for i, t in enumerate(tracks)} | {
        ("sea", "albums", i + 1): ("Sea", None) for i in range(5)}
