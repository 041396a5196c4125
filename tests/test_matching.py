"""The trigram-indexed substring join returns exactly the pairs a full comparison finds."""

import random
import re

from tracklake.operators.matching import contains_join


def like_contains(value, q, strip_percent):
    if value is None or q is None:
        return False
    if strip_percent:
        q = q.replace("%", "")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pattern = "".join("." if ch == "_" else (".*" if ch == "%" else re.escape(ch))
                      for ch in q.translate(fold))
    return re.search(pattern, value.translate(fold), re.S) is not None


def test_contains_join_equals_full_comparison(spark):
    rnd = random.Random(9)
    alphabet = "abAB _%é\\-"
    values = [(u, f"s{i}", "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))))
              for u in (1, 2) for i in range(60)]
    values.append((1, "null", None))
    queries = {(u, "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 5))))
               for u in (1, 2, 3) for _ in range(40)}
    vdf = spark.createDataFrame(values, "user_id bigint, song_id string, name string")
    qdf = spark.createDataFrame(sorted(queries), "user_id bigint, q string")
    for strip in (True, False):
        want = {(u, q, s) for u, q in queries for vu, s, name in values
                if vu == u and like_contains(name, q, strip)}
        for index_above in (0, 1000):  # every user through the index, then none
            got = {(r["user_id"], r["q"], r["song_id"]) for r in contains_join(
                qdf, vdf, ["user_id"], "q", ["name"], strip, index_above).collect()}
            assert got == want
