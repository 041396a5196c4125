"""The replay of a mutation log, checked against one that takes the log step by step."""

import datetime as dt
import json
import random

import pyarrow as pa
import pytest

from tracklake.functions.schemas import SONG_COLUMNS, table_schema
from tracklake.operators import replay
from tracklake.plans.maintenance import replay_mutations

START = dt.datetime(2026, 1, 1)
SHARED = ["name", "description", "shareState"]


def made_up_log(pick, n):
    """A log made up for the test: few ids, so that creates, edits and deletes of one thing mix."""
    def one(kind, k=4):
        return f"{kind}{pick.randrange(k)}"

    log = []
    for i in range(n):
        op, new = pick.choice(["create", "update", "delete"]), None
        target = pick.choice(["track", "playlist", "entry", "entry", "station"])
        if target == "track":
            new = one("s")
            body = {"create": {"storeId": one("T")}, "update": {"id": new, "rating": pick.choice(["1", "4", "9"])},
                    "delete": {"id": new}}[op]
        elif target == "playlist":
            new = one("p")
            body = {} if op == "create" else {"id": new}
            if op != "delete":
                body |= {f: f"{f}{i}" for f in SHARED if pick.random() < 0.5}
        elif target == "entry":
            new = one("e", 9)
            body = {"create": {"playlistId": one("p"), "trackId": one("T")}, "delete": {"id": new},
                    "update": {"id": new, pick.choice(["precedingEntryId", "followingEntryId"]): one("e", 9)}}[op]
            if op == "create":
                new = f"e{9 + i}" if pick.random() < 0.5 else f"n{i}"
        else:
            new = one("r", 5)
            op = "delete" if op == "delete" else "createOrGet"
            body = {"id": new} if op == "delete" else {"name": f"n{i}", "seed": {"artistId": one("a", 2)}}
            new = new if op == "delete" else f"r{i % 5}-{i}" if pick.random() < 0.3 else new
        code = "OK" if pick.random() < 0.9 else "CONFLICT"
        log.append((f"b{i // 5:03}", i % 5, 1, START + dt.timedelta(minutes=i // 5), target, op,
                    json.dumps(body), new, code, None))
    return log


def step_by_step(log):
    songs = {"s0": ("old", 2), "s1": ("old", 3)}
    playlists = {"p0": ["old", None, "PUBLIC"]}
    entries = {"p0": [("e0", "T0"), ("e1", "T1"), ("e2", "T2")]}
    stations = [("r0", "a0", "old")]
    for _, _, _, _, target, op, body, new, code, _ in log:
        if code != "OK":
            continue
        body = json.loads(body)
        key = body.get("id", new)
        if target == "track":
            if op == "create" and body["storeId"] != "T3":  # the store has no T3
                songs[new] = (body["storeId"], 0)
            elif op == "update" and key in songs and body["rating"] != "9":
                songs[key] = (songs[key][0], int(body["rating"]))
            elif op == "delete":
                songs.pop(key, None)
        elif target == "playlist":
            if op == "create" and key not in playlists:
                playlists[key] = [body.get("name"), body.get("description"), body.get("shareState", "PRIVATE")]
                entries[key] = []
            elif op == "update" and key in playlists:
                playlists[key] = [body.get(f, v) for f, v in zip(SHARED, playlists[key])]
            elif op == "delete":
                playlists.pop(key, None)
                entries.pop(key, None)
        elif target == "entry" and op == "create":
            if body["playlistId"] in entries:
                entries[body["playlistId"]].append((new, body["trackId"]))
        elif target == "entry":
            for rows in entries.values():
                names = [e for e, _ in rows]
                anchor = body.get("precedingEntryId", body.get("followingEntryId"))
                if key in names and (op == "delete" or (anchor in names and anchor != key)):
                    row = rows.pop(names.index(key))
                    if op == "update":
                        rows.insert([e for e, _ in rows].index(anchor) + ("precedingEntryId" in body), row)
        elif op == "delete":
            stations = [s for s in stations if s[0] != key]
        elif body["seed"]["artistId"] not in [s[1] for s in stations]:
            stations.append((new, body["seed"]["artistId"], body["name"]))
    return (
        {(k, *v) for k, v in songs.items()}, {(k, *v) for k, v in playlists.items()},
        {(p, i + 1, *e) for p, rows in entries.items() for i, e in enumerate(rows)}, set(stations))


@pytest.fixture(scope="module")
def current(spark):
    def rows(name, values):
        schema = table_schema(name)
        return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)

    songs = rows("song_catalog", [{"user_id": 1, "song_id": s, "title": "old", "rating": r} for s, r in (("s0", 2), ("s1", 3))])
    store = rows("store_tracks", [{"store_id": t, "title": t} for t in ("T0", "T1", "T2")])
    seed = (3, None, None, "a0", None, None, None, None)
    stations = rows("station_feed", [{"user_id": 1, "id": "r0", "name": "old", "seed": seed, "deleted": False}])
    playlists = spark.createDataFrame(
        [(1, "p0", "old", None, "PUBLIC")],
        "user_id bigint, playlist_id string, name string, description string, share_state string")
    entries = spark.createDataFrame(
        [(1, "p0", f"e{i}", f"T{i}", str(i), "2") for i in range(3)],
        "user_id bigint, playlist_id string, entry_id string, track_id string, absolute_position string, source string")
    return songs, playlists, entries, stations, store


@pytest.mark.parametrize("seed", range(4))
def test_random_log(spark, current, seed):
    log = made_up_log(random.Random(seed), 150)
    shuffled = random.Random(seed).sample(log, len(log)) + log[:5]  # one batch is logged twice
    out = replay_mutations(*current, spark.createDataFrame(shuffled, table_schema("mutation_log")))
    assert out["song_catalog"].columns == SONG_COLUMNS
    got = [
        out["song_catalog"].select("song_id", "title", "rating"),
        out["playlists"].select("playlist_id", "name", "description", "share_state"),
        out["entries"].select("playlist_id", "pos", "entry_id", "track_id"),
        out["stations"].select("station_id", "seed_id", "name"),
    ]
    for table, expected in zip(got, step_by_step(log)):
        rows = [tuple(r) for r in table.collect()]
        assert len(rows) == len(expected) and set(rows) == expected
    assert out["entries"].filter("source is null").count() == 0


def test_delete_then_create_and_create_then_delete(spark, current):
    steps = [("delete", {"id": "r0"}, None), ("createOrGet", {"name": "fresh", "seed": {"artistId": "a0"}}, "fresh"),
             ("createOrGet", {"name": "tmp", "seed": {"artistId": "a1"}}, "tmp"), ("delete", {"id": "tmp"}, None)]
    log = [("b", i, 1, START, "station", op, json.dumps(body), new, "OK", None) for i, (op, body, new) in enumerate(steps)]
    out = replay_mutations(*current, spark.createDataFrame(log, table_schema("mutation_log")))
    assert [r.station_id for r in out["stations"].collect()] == ["fresh"]
    assert out["song_catalog"].count() == 2 and out["entries"].count() == 3


def test_many_playlists_are_folded_together(monkeypatch):
    monkeypatch.setattr(replay, "FOLDED", 2)
    old = [{"entry_id": e, "track_id": "T", "source": "2"} for e in "ab"]
    made, gone, new = ({"change": c, "entry_id": e, "track_id": "U", "source": "1"}
                       for c, e in (("playlist create", None), ("entry delete", "a"), ("entry create", "c")))
    move = {"change": "entry update", "entry_id": "b", "preceding": "c", "following": None}
    batch = pa.RecordBatch.from_pylist([
        {"user_id": u, "playlist_id": f"p{u}", "entries": entries, "changes": changes} for u, entries, changes in
        [(1, old, [made, gone, new, move]), (2, None, [made, new]), (3, None, [new]), (4, old, [made]), (5, old, [gone])]])
    folded = [r for out in replay._fold_playlists(iter([batch])) for r in out.to_pylist()]
    assert [(r["user_id"], "".join(e["entry_id"] for e in r["folded"])) for r in folded] == [
        (1, "cb"), (2, "c"), (3, ""), (4, "ab"), (5, "b")]
