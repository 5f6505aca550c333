"""Reading the text tables of a folder, and joins with sides of a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side of up to this many bytes, as JSON text, is sent to every task.
MOST_BYTES = 8 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def measured(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its measured size allows; else joins with it shuffle both sides."""
    size = df.agg(F.coalesce(F.sum(F.length(F.to_json(F.struct("*")))), F.lit(0))).first()[0]
    return F.broadcast(df) if size <= MOST_BYTES else df
