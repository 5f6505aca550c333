"""Shards of bounded size by extendible hashing, with DataFrame operations only.

A directory is indexed by the first bits of a row's hash. A bucket over the byte limit is split on one
more bit, and only such a bucket, until every shard fits. Splitting works on sums for short hash
prefixes, not on rows; what one prefix still holds too much of is summed again by longer ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.llm.tables import measured
from voxelframe.session import cut_lineage

HASH_BITS = 64
_SPARE_BITS = 6


def _prefix(of: Column, bits: Column | int) -> Column:
    """The first ``bits`` of a 64-bit hash as text."""
    return F.substring(F.lpad(F.bin(of), HASH_BITS, "0"), F.lit(1), bits if isinstance(bits, Column) else F.lit(bits))


def directory(hashed: DataFrame, limit: int) -> DataFrame:
    """(prefix, shard_bytes, shard_rows): the leaves of the directory over rows of (hash, bytes).

    A leaf is the shortest prefix whose rows fit ``limit``, so the leaves cover every hash once. Rows
    of one single hash cannot be told apart; their leaf has all 64 bits and may exceed the limit.
    """
    total = hashed.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    known, step, leaves, open_rows = 0, math.ceil(math.log2(max(1.0, total / limit))) + _SPARE_BITS, None, hashed
    while True:
        bits = min(HASH_BITS, known + step)
        cells = cut_lineage(open_rows.groupBy(_prefix(F.col("hash"), bits).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")))
        sums = (cells.select("*", F.explode(F.sequence(F.lit(known), F.lit(bits))).alias("bits"))
                .groupBy(F.substring("cell", F.lit(1), F.col("bits")).alias("prefix"), "bits")
                .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")))
        sums = cut_lineage(sums.withColumn("parent", F.substring("prefix", F.lit(1), F.greatest(F.col("bits") - 1, F.lit(0)))))
        split = sums.filter(F.col("shard_bytes") > limit).select(F.col("prefix").alias("parent"))
        fit = sums.filter((F.col("shard_bytes") <= limit) | (F.col("bits") == HASH_BITS))
        new = fit.filter(F.col("bits") > known).join(split, "parent", "left_semi").select("prefix", "shard_bytes", "shard_rows")
        leaves = new.union(fit.filter("bits = 0").select(new.columns)) if leaves is None else leaves.union(new)
        over = sums.filter((F.col("bits") == bits) & (F.col("shard_bytes") > limit)).select("prefix")
        if bits == HASH_BITS or over.isEmpty():
            return cut_lineage(leaves)
        open_rows = hashed.withColumn("prefix", _prefix(F.col("hash"), bits)).join(measured(over), "prefix", "left_semi")
        known, step = bits, 2 * step


def assign(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, shard, bytes): every row of ``docs`` as a struct, with its shard and its text's bytes in UTF-8.

    The shards' texts hold at most ``limit`` bytes. A longer text has a shard of its own. Rows are
    hashed by id and text; if rows that share both exceed the limit, they are numbered, whatever their
    other columns hold, and dealt out to numbered parts of their shard. Null and empty texts have no bytes; an empty table has no shards.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("hash"),
                       F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("bytes"))
    slim = cut_lineage(rows.filter(F.col("bytes") <= limit).select("hash", "bytes"))
    leaves = directory(slim, limit)
    least = leaves.agg(F.coalesce(F.min(F.length("prefix")), F.lit(0))).first()[0]
    found = leaves.select("prefix", "shard_bytes", F.substring("prefix", 1, least).alias("first")) if least else leaves.select("prefix", "shard_bytes", F.lit("").alias("first"))
    rows = rows.withColumn("path", _prefix(F.col("hash"), HASH_BITS))
    alone = rows.filter(F.col("bytes") > limit).select("row", F.concat(F.lit("single_"), F.hex("hash")).alias("shard"), "bytes")
    dealt = rows.filter(F.col("bytes") <= limit).join(measured(found), (_prefix(F.col("hash"), least) == F.col("first")) & F.startswith("path", "prefix"))
    shard = F.concat(F.lit("bits_"), F.col("prefix"))
    if leaves.filter(F.col("shard_bytes") > limit).isEmpty():
        return dealt.select("row", shard.alias("shard"), "bytes").union(alone)
    # no hash tells these rows apart: each task numbers its own, after those of earlier tasks
    equal = cut_lineage(dealt.filter(F.col("shard_bytes") > limit).select("row", "prefix", "bytes", F.spark_partition_id().alias("task")))
    held = equal.groupBy("prefix", "task").agg(F.count("*").alias("n"))
    before = held.select("prefix", "task", (F.sum("n").over(Window.partitionBy("prefix").orderBy("task")) - F.col("n")).alias("before"))
    number = F.col("before") + F.row_number().over(Window.partitionBy("prefix", "task").orderBy("bytes")) - 1
    parts = equal.join(measured(before), ["prefix", "task"]).select(
        "row", F.concat(shard, F.lit("_"), F.floor(number / F.floor(F.lit(limit) / F.col("bytes")))).alias("shard"), "bytes")
    return dealt.filter(F.col("shard_bytes") <= limit).select("row", shard.alias("shard"), "bytes").union(parts).union(alone)


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> str:
    """Write ``docs`` to Parquet, one folder for each shard, and return the name of the column that has the shard.

    It is ``shard``, with underscores before it while the table has such a column itself. One task
    writes a shard, whose size is bounded.
    """
    name = "shard"
    while name in [c.lower() for c in docs.columns]:
        name = f"_{name}"
    assign(docs, limit, id_col, text_col).repartition("shard").select("row.*", F.col("shard").alias(name)).write.partitionBy(name).parquet(path)
    return name
