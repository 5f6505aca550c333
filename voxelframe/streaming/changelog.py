"""An idempotent change-log sink for streaming aggregates.

Each micro-batch of an ``update``-mode query is written to its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a failure or restart rewrites the same folder instead of
appending twice. Readers take, per key, the row of the highest batch id: the latest value of an
aggregate. Nothing is ever read and rewritten in place.

``compact`` merges finished batches into a snapshot beside the log, so that reading costs what the keys
cost and not what all batches since the start do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _writer(path: str, then: Callable[[SparkSession, int], None] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if then:
            then(batch.sparkSession, batch_id)
    return write


def _numbered(spark: SparkSession, path: str, prefix: str, finished: bool = False) -> list[int]:
    """Sorted numbers of the folders ``<prefix><n>`` in ``path``; with ``finished`` only those whose write ended."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(at):
        return []
    names = [f.getPath().getName() for f in files.listStatus(at)]
    found = sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))
    return [n for n in found if not finished or files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{prefix}{n}/_SUCCESS"))]


def _log(spark: SparkSession, path: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """Rows of the newest snapshot and of the batches after it, with their ``batch_id``; None if there are none."""
    snapshots = _numbered(spark, f"{path}-snapshots", "upto=", finished=True)
    upto = snapshots[-1] if snapshots else -1
    batches = [f"{path}/batch_id={n}" for n in _numbered(spark, path, "batch_id=") if n > upto and (before is None or n < before)]
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.option("basePath", path).parquet(*batches).withColumn("batch_id", F.col("batch_id").cast("bigint")) if batches else None
    if snapshots:
        old = spark.read.parquet(f"{path}-snapshots/upto={upto}")
        rows = old if rows is None else old.unionByName(rows)
    return rows


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in rows.columns if c not in keys]
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return g.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def compact(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Merge the last snapshot and all later batches but the newest into a new snapshot; returns its last batch id.

    The newest batch stays out because a restarted query may write it again. Readers use a snapshot once its
    write has ended, so they can go on meanwhile, and an interrupted call changes nothing. The folders that a
    snapshot replaces are no longer read; they stay for whoever keeps the storage (see ``replaced``)."""
    batches, done = _numbered(spark, path, "batch_id="), _numbered(spark, f"{path}-snapshots", "upto=", finished=True)
    if len(batches) < 2 or (done and batches[-2] <= done[-1]):
        return None
    _newest(_log(spark, path, before=batches[-1]), keys).write.mode("overwrite").parquet(f"{path}-snapshots/upto={batches[-2]}")
    return batches[-2]


def replaced(spark: SparkSession, path: str) -> list[str]:
    """Folders whose rows are in a newer snapshot: no reader that starts from now on needs them."""
    done = _numbered(spark, f"{path}-snapshots", "upto=", finished=True)
    return [f"{path}/batch_id={n}" for n in _numbered(spark, path, "batch_id=") if done and n <= done[-1]] + [
        f"{path}-snapshots/upto={n}" for n in done[:-1]]


def start(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
          available_now: bool = True, name: str | None = None, then: Callable[[SparkSession, int], None] | None = None) -> StreamingQuery:
    """Start ``stream`` into the change log at ``path`` with its own checkpoint folder.

    ``then(spark, batch_id)`` runs after each batch is written, and again if the batch is replayed."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(_writer(path, then))
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def run_to_end(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
               then: Callable[[SparkSession, int], None] | None = None) -> None:
    """Process everything available now, then stop."""
    q = start(stream, path, checkpoint, output_mode, then=then)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """Per key, the row of the highest batch id (NULL keys match NULL), or of the highest under ``before``; None without any batch."""
    rows = _log(spark, path, schema, before)
    return None if rows is None else _newest(rows, keys).drop("batch_id")
