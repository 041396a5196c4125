"""First load from exported pages, checked against Python's JSON reader and dictionaries."""

import json
import os
import re
import tempfile
from collections import Counter

import pytest

from tests.conftest import scale_dir
from tracklake.plans.playlists import import_libraries
from tracklake.sources import snapshots
from tracklake.sources.tables import read_table


def number(v):
    return int(v) if isinstance(v, str) and re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", v) else None


def newest(rows, feed, key):
    """Latest live record of each (user, id), from pages in any order."""
    best = {}
    for page_id, row in {r.page_id: r for r in rows if r.feed == feed}.items():
        try:
            items = (json.loads(row.body or "").get("data") or {}).get("items") or []
        except (ValueError, AttributeError):
            continue
        for slot, r in enumerate(items):
            modified = number(r.get("lastModifiedTimestamp"))
            order = (modified is not None, modified or 0, row.page, slot, page_id)
            if key(r) is not None and order > best.get((row.user_id, key(r)), ((), None))[0]:
                best[row.user_id, key(r)] = (order, r)
    return {k: r for k, (_, r) in best.items() if r.get("deleted") is not True}


def expected(rows):
    songs = newest(rows, "track", lambda r: next((r[k] for k in ("id", "storeId", "trackId") if r.get(k) is not None), None))
    lists = {k: r for k, r in newest(rows, "playlist", lambda r: r.get("id")).items() if r.get("type") != "SHARED" and r.get("name")}
    entries = {k: r for k, r in newest(rows, "entry", lambda r: r.get("id")).items() if (k[0], r.get("playlistId")) in lists}
    embedded = {(u, r["track"]["storeId"]) for (u, _), r in entries.items() if (r.get("track") or {}).get("storeId")}
    lost = [k for k, r in entries.items() if (k[0], r.get("trackId")) not in songs and (k[0], r.get("trackId")) not in embedded]
    seconds = Counter()
    for (user, _), r in songs.items():
        seconds[user] += (number(r.get("durationMillis")) or 0) // 1000
    n_songs, n_lists, n_entries, n_embedded, n_lost = (Counter(u for u, _ in x) for x in (songs, lists, entries, embedded, lost))
    return {(u, n_songs[u], seconds[u], n_lists[u], n_entries[u], n_embedded[u], n_lost[u]) for u in {r.user_id for r in rows}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summary_and_tables(spark, folder):
    exported = read_table(spark, scale_dir(folder), "feed_pages")
    out = tempfile.mkdtemp(prefix="tracklake-import-")
    got = {tuple(r) for r in import_libraries(spark, exported.union(exported.limit(5)).repartition(3), out, "first").collect()}
    assert got == expected(exported.collect()) and sum(r[1] for r in got) and sum(r[5] for r in got)
    tables = {t: snapshots.read_current(spark, os.path.join(out, t), "user_id bigint") for t in ("song_catalog", "playlists", "entries")}
    assert tables["playlists"].count() == sum(r[3] for r in got) and tables["entries"].count() == sum(r[4] for r in got)
    assert tables["song_catalog"].count() >= sum(r[1] for r in got)
    assert snapshots.current_path(spark, os.path.join(out, "artists"))
