"""Streams equal batch: split feeds, a restart halfway, and a replayed file."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.conftest import scale_dir
from tracklake.plans import reference_sql
from tracklake.plans import streams
from tracklake.sources.tables import read_table

PARTS = 4


def _split_copy(spark, src_root, dst_root, name, parts=PARTS):
    """Write table `name` as `parts` files whose rows arrive in a scrambled order."""
    df = read_table(spark, src_root, name)
    bucket = F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in df.columns[:3]]), F.lit(parts))
    out = os.path.join(dst_root, f"{name}.parquet")
    df.withColumn("_b", bucket).repartition(parts, "_b").drop("_b").write.parquet(out)
    return sorted(p for p in os.listdir(out) if p.endswith(".parquet"))


def _stage(files_dir, staged_dir, names):
    os.makedirs(staged_dir, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(files_dir, n), os.path.join(staged_dir, n))


@pytest.fixture(scope="module")
def split_root(spark):
    src = scale_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="tracklake-stream-test-")
    full = os.path.join(work, "full")
    for name in ["track_feed", "playlist_feed", "entry_feed", "play_log"]:
        _split_copy(spark, src, full, name)
    for name in ["song_catalog", "store_tracks"]:
        read_table(spark, src, name).write.parquet(os.path.join(full, f"{name}.parquet"))
    return src, work, full


def _run_in_two_halves(spark, split_root, names, run):
    """Run the stream over the first half of every feed's files, restart, run over the rest."""
    src, work, full = split_root
    staged = tempfile.mkdtemp(prefix="staged-", dir=work)
    for name in ["song_catalog", "store_tracks"]:
        shutil.copytree(os.path.join(full, f"{name}.parquet"), os.path.join(staged, f"{name}.parquet"))
    files = {n: sorted(f for f in os.listdir(os.path.join(full, f"{n}.parquet")) if f.endswith(".parquet"))
             for n in names}
    out = tempfile.mkdtemp(prefix="out-", dir=work)
    for n in names:
        _stage(os.path.join(full, f"{n}.parquet"), os.path.join(staged, f"{n}.parquet"),
               files[n][: PARTS // 2])
    run(spark, staged, out, 1)
    for n in names:
        _stage(os.path.join(full, f"{n}.parquet"), os.path.join(staged, f"{n}.parquet"),
               files[n][PARTS // 2:])
        # A replay: the first file delivered again under another name.
        shutil.copy(os.path.join(full, f"{n}.parquet", files[n][0]),
                    os.path.join(staged, f"{n}.parquet", "replayed-" + files[n][0]))
    return run(spark, staged, out, 1)


def test_play_counts_stream_equals_batch(spark, split_root):
    src = split_root[0]
    got = _run_in_two_halves(spark, split_root, ["play_log"], streams.run_play_counts)
    assert_same(got, duck(src), reference_sql("stream_play_counts"))
