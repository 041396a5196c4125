"""Exported feed pages read back into exactly the feed rows they were written from."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tracklake.sources.feeds import FEED_TABLES, camel, export_feed, scan_feed, snake
from tracklake.sources.tables import read_table


def test_names_convert_both_ways():
    assert camel("last_modified_timestamp") == "lastModifiedTimestamp"
    assert snake("albumArtRef") == "album_art_ref"


@pytest.mark.parametrize("kind", ["track", "playlist", "entry"])
def test_pages_round_trip(spark, kind):
    rows = read_table(spark, scale_dir("odd"), FEED_TABLES[kind])
    # Export order within a page is the slot; the scan numbers records from 0.
    w = Window.partitionBy("user_id", "page").orderBy("slot")
    rows = rows.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))
    path = os.path.join(tempfile.mkdtemp(prefix="pages-"), kind)
    export_feed(rows, path, kind)
    back = scan_feed(spark, path, kind)
    assert back.columns == rows.columns
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_page_without_data_is_empty(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pages-"), "empty.json")
    with open(path, "w") as f:
        f.write('{"user_id": 1, "page": 0, "kind": "sj#trackList", "nextPageToken": "x"}\n')
    assert scan_feed(spark, path, "track").count() == 0


def test_unknown_record_fields_are_reported(spark):
    from tracklake.sources.feeds import unknown_fields

    path = os.path.join(tempfile.mkdtemp(prefix="pages-"), "extra.json")
    # A made-up page whose second record carries a field the schema does not declare.
    with open(path, "w") as f:
        f.write('{"user_id": 1, "page": 3, "kind": "sj#trackList", "data": {"items": ['
                '{"id": "a", "title": "x"}, {"id": "b", "moodTag": "calm", "title": "y"}]}}\n')
    got = [tuple(r) for r in unknown_fields(spark, path, "track").collect()]
    assert got == [(1, 3, 1, "moodTag", "unknown", "calm")]
    assert scan_feed(spark, path, "track").count() == 2
