"""Streaming equals batch when the input arrives split into files, in any order, with a restart
between batches and redelivered rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from compare import compare, duck
from voxelframe import reference_sql
from voxelframe.operators import steps
from voxelframe.sources.tables import read_stream, read_table
from voxelframe.streaming import changelog, jobs


def _split(spark, root, name, folder, parts=3):
    """Write the table as ``parts`` files in reverse row order, plus one file delivered twice."""
    t = pq.read_table(f"{root}/{name}.parquet")
    rev = t.take(pa.array(list(range(t.num_rows - 1, -1, -1))))
    chunks = [rev.take(pa.array(list(range(i, rev.num_rows, parts)))) for i in range(parts)]
    os.makedirs(f"{folder}/in", exist_ok=True)
    for i, c in enumerate(chunks + chunks[:1]):
        pq.write_table(c, f"{folder}/in/{name}-{i}.parquet")


def _run_with_restarts(spark, folder, name, build, out, mode="update"):
    # one file per trigger, stopping and restarting the query after the first trigger
    for _ in range(2):
        stream = build(read_stream(spark, f"{folder}/in", name, max_files_per_trigger=1))
        changelog.run_to_end(stream, f"{out}/log", f"{out}/checkpoint", mode)


def test_stream_epoch_losses_equals_batch(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    _split(spark, root, "step_log", scratch)
    _run_with_restarts(spark, scratch, "step_log", jobs.latest_step_updates, f"{scratch}/out")
    got = steps.epoch_losses(changelog.latest(spark, f"{scratch}/out/log", steps.STEP_KEYS))
    want = steps.epoch_losses(read_table(spark, root, "step_log"))
    assert compare(got.collect(), got.columns, want.columns, want.collect()) is None


def test_stalls_are_alerted_once_whatever_the_order_of_arrival(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    _split(spark, root, "epoch_metrics", scratch)
    for _ in range(2):
        stream = read_stream(spark, f"{scratch}/in", "epoch_metrics", max_files_per_trigger=1)
        jobs.track_stalled_epochs(stream, f"{scratch}/out", compact_every=2)
    got = jobs.stalled_epochs(spark, f"{scratch}/out")
    cols, rows = duck(root, reference_sql.load("stream_stalled_epochs"))
    assert rows and compare(got.collect(), got.columns, cols, rows) is None
    changes = spark.read.parquet(f"{scratch}/out/alerts").drop("batch_id")
    assert changes.count() == changes.distinct().count()


def test_compaction_keeps_the_latest_rows_and_survives_a_crash(spark, scratch):
    log = f"{scratch}/log"
    write = lambda n, rows: changelog.write_batch(spark.createDataFrame(rows, "k int, v int"), log, n)
    read = lambda: {(r.k, r.v) for r in changelog.latest(spark, log, ["k"]).collect()}
    for n, rows in enumerate([[(1, 10), (None, 5)], [(1, 11), (2, 20)], [(2, 21)]]):
        write(n, rows)
    assert changelog.compact(spark, log, ["k"]) == 1 and read() == {(1, 11), (None, 5), (2, 21)}
    assert changelog.compact(spark, log, ["k"]) is None
    write(2, [(2, 21)])  # a restarted query writes its last batch again
    write(3, [(1, 12), (3, None)])
    os.makedirs(f"{log}-snapshots/upto=2")  # a compaction that never ended
    assert read() == {(1, 12), (None, 5), (2, 21), (3, None)}
    assert changelog.compact(spark, log, ["k"]) == 2 and read() == {(1, 12), (None, 5), (2, 21), (3, None)}
    files = changelog.latest(spark, log, ["k"]).inputFiles()
    old = changelog.replaced(spark, log)
    assert len(old) == 4 and not any(f"{o.removeprefix('file:')}/" in f for o in old for f in files)
