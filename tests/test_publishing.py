"""A batch that stops between two writes, or comes again, loses and changes nothing."""

import json
import os
import tempfile

import pytest

from tests.conftest import scale_dir
from tracklake.plans.maintenance import apply_play_batch
from tracklake.sources import snapshots
from tracklake.sources.tables import read_table
from tracklake.streaming.library_sync import apply_track_batch


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_a_stopped_library_batch_starts_over(spark, monkeypatch, stop_after):
    root = scale_dir("sf0.001")
    feed = read_table(spark, root, "track_feed")
    write, results = snapshots.write_snapshot, []
    for stops in (False, True):
        out = tempfile.mkdtemp(prefix="tracklake-publish-")
        catalog = os.path.join(out, "song_catalog")
        snapshots.publish(read_table(spark, root, "song_catalog").dropDuplicates(), catalog, "initial")
        if stops:
            written = []

            def failing(df, table_dir, snapshot):
                if len(written) == stop_after:
                    raise RuntimeError("stopped")
                written.append(table_dir)
                return write(df, table_dir, snapshot)

            with monkeypatch.context() as m:
                m.setattr(snapshots, "write_snapshot", failing)
                with pytest.raises(RuntimeError):
                    apply_track_batch(spark, feed, out, "", "", "batch-0", 0)
            assert snapshots.published_batches(spark, catalog) == set()
        apply_track_batch(spark, feed, out, "", "", "batch-0", 0)
        results.append(_rows(spark.read.parquet(snapshots.current_path(spark, catalog))))
    assert results[0] == results[1]


def test_a_repeated_play_batch_changes_nothing(spark):
    root = scale_dir("sf0.001")
    songs, plays = read_table(spark, root, "song_catalog"), read_table(spark, root, "play_log")
    out = tempfile.mkdtemp(prefix="tracklake-publish-")
    first = apply_play_batch(spark, songs, plays, out, "day-1")
    before = _rows(spark.read.parquet(first))
    assert apply_play_batch(spark, songs, plays, out, "day-1") == first
    assert _rows(spark.read.parquet(first)) == before
    events = snapshots.current_path(spark, os.path.join(out, "applied_events"))
    assert spark.read.parquet(events).count() == plays.select("event_id").distinct().count()
