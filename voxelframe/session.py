"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "voxelframe") -> SparkSession:
    """A local SparkSession with the settings the library expects (UTC, AQE, Arrow)."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = b.config("spark.driver.memory", os.environ.get("VOXELFRAME_DRIVER_MEMORY", "8g"))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one set on the
    SparkContext). Only a local session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        conf = tempfile.mkdtemp(prefix="voxelframe-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work folder for one job's written table."""
    return f"{work_dir(spark)}/voxelframe/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared work folder (survives executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: A side of a join that is sent to every task has at most this many bytes, as JSON text.
MOST_BROADCAST_BYTES = 32 << 20


def small_side(df: DataFrame) -> DataFrame:
    """``df``, stored once and marked for broadcast if its measured size allows; else joins with it shuffle both sides.

    The planner judges arrays by the size of their files and would rather send compressed images than a few models."""
    df = cut_lineage(df)
    size = df.agg(F.coalesce(F.sum(F.length(F.to_json(F.struct("*")))), F.lit(0))).first()[0]
    return F.broadcast(df) if size <= MOST_BROADCAST_BYTES else df
