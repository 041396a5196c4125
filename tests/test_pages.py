"""Exported feed pages read with Spark, checked against Python's JSON reader."""

import json

import pytest

from tests.conftest import scale_dir
from tracklake.plans.ingest import feed_page_scan
from tracklake.sources import pages
from tracklake.sources.tables import read_table


def read_page(row):
    """Records of one page by Python's reader; None when the page is unreadable."""
    try:
        page = json.loads(row.body or "")
    except ValueError:
        return None
    own_id = {"series": "seriesId", "episode": "episodeId"}.get(row.feed, "id")
    parent = {"entry": "playlistId", "episode": "seriesId"}.get(row.feed, "")
    items = (page.get("data") or {}).get("items") or []
    return [(row.page_id, row.user_id, row.feed, row.page, slot, r.get("kind"), r.get(own_id),
             r.get("name", r.get("title")), r.get(parent), r.get("lastModifiedTimestamp"), r.get("deleted"))
            for slot, r in enumerate(items)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_records_match_python(spark, folder):
    exported = read_table(spark, scale_dir(folder), "feed_pages")
    read = {row.page_id: read_page(row) for row in exported.collect()}
    expected = [r for records in read.values() for r in records or []]
    got = [tuple(r) for r in feed_page_scan(spark, scale_dir(folder)).collect()]
    assert len(got) == len(expected) and set(got) == set(expected)
    assert {r.page_id for r in pages.unreadable(exported).collect()} == {p for p, r in read.items() if r is None}


def test_typed_fields(spark):
    # Made-up pages: a nested record, a value of a wrong type, an array for a page and a page sent twice.
    track = {"id": "e", "playlistId": "p", "track": {"storeId": "T1", "year": 2001, "albumArtRef": [{"url": "u"}]}}
    bodies = [{"data": {"items": [track, {"id": "f", "deleted": "maybe", "new": 1}]}}, [1], {}]
    rows = [(i, 1, "entry", None, 0, json.dumps(b)) for i, b in enumerate(bodies)]
    exported = spark.createDataFrame(rows + rows[:1], pages.table_schema("feed_pages"))
    first, second = pages.feed_records(exported, "entry").orderBy("slot").collect()
    assert (first.track.store_id, first.track.year, first.track.album_art_ref[0].url) == ("T1", 2001, "u")
    assert (second.id, second.deleted, second.track) == ("f", None, None)
    assert [r.page_id for r in pages.unreadable(exported).collect()] == [1]


def test_repeated_keys_keep_their_last_value(spark):
    # A made-up page whose record names one field twice.
    body = '{"data": {"items": [{"id": "a", "name": "x", "name": "y"}, {"id": "b"}]}, "kind": 1, "kind": 2}'
    exported = spark.createDataFrame([(1, 1, "playlist", None, 0, body)], pages.table_schema("feed_pages"))
    assert [(r.id, r.name) for r in pages.feed_records(exported, "playlist").orderBy("slot").collect()] == [("a", "y"), ("b", None)]
    assert pages.unreadable(exported).count() == 0
