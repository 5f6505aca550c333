"""Resample documents towards a target distribution by importance weights.

Texts are described by hashed runs of words. How much more often the target texts use a bucket than the
documents do is its gain, held in one array of fixed size with which tasks score whole texts. Random
noise on the scores makes the highest ones a sample without replacement (Gumbel top-k).

The k-th highest score is found by a distributed quickselect: rows are counted on both sides of a few
random pivot keys until one key is left, so only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.llm.tables import measured
from voxelframe.session import cut_lineage, new_output_path

PIVOTS = 32
#: Letters and digits of ASCII and every byte of longer UTF-8 characters belong to words, lower-cased; all else parts them.
_IN_WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
_WORDS_REMEMBERED = 1 << 20
_TEXTS_AT_ONCE = 100


class Buckets:
    """Bucket numbers of a text's features: all runs of 1 to ``longest`` consecutive words, repeats included."""

    def __init__(self, count: int, longest: int):
        self.count, self.longest, self.known = count, longest, {}

    def _of(self, feature: bytes) -> int:
        if len(self.known) >= _WORDS_REMEMBERED:
            self.known.clear()
        return self.known.setdefault(feature, zlib.crc32(feature) % self.count)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").translate(_IN_WORDS).split()
        runs = (words, *(map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, self.longest + 1)))
        known, of = self.known, self._of
        return np.fromiter((known[f] if f in known else of(f) for f in chain(*runs)), np.int64)


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket. Each task adds up its own and returns one row a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, total = Buckets(buckets, longest), np.zeros(buckets, np.int64)
        for b in batches:
            for i in range(0, b.num_rows, _TEXTS_AT_ONCE):
                found = [of(t.as_py()) for t in b.column(0).slice(i, _TEXTS_AT_ONCE)]
                total += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the source, each count raised by one."""
    s, t, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """(id, n_features, weight): the floored mean gain of each text's features, 0 without any."""
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Buckets(len(gain), longest)
        for b in batches:
            found = [of(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([len(f) for f in found], pa.int64()),
                                              pa.array([int(gain[f].sum()) // max(1, len(f)) for f in found], pa.int64())], ["id", "n_features", "weight"])
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(score, f"id {kind}, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Thousandths of Gumbel noise from 32 bits of a hash of the id, which is "null" for null."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def kth_key(keys: DataFrame, k: int, seed: int = 0) -> Column:
    """The ``k``-th smallest of the structs in column ``key``, as a literal; 1 <= k <= rows.

    Each round draws random pivots among the keys still in question, counts the rows between and at them
    and keeps the one stretch that holds the k-th row. Rows that share a key are counted, not gathered.
    """
    kind, inside, before = keys.schema["key"].dataType, F.lit(True), 0
    literal = lambda r: F.struct(*(F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in kind.fields))
    for turn in range(10_000):
        left = keys.filter(inside)
        pivots = sorted({r["key"] for r in left.orderBy(F.xxhash64("key", F.lit(seed + turn))).limit(PIVOTS).collect()},
                        key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))
        lits = [literal(p) for p in pivots]
        stretch = sum((F.when(F.col("key") > p, 1).otherwise(0) + F.when(F.col("key") >= p, 1).otherwise(0) for p in lits), F.lit(0))
        held = {r["stretch"]: r["count"] for r in left.groupBy(stretch.alias("stretch")).count().collect()}
        for at in sorted(held):
            if before + held[at] >= k:
                break
            before += held[at]
        if at % 2:  # an odd stretch is a pivot itself
            return lits[at // 2]
        if at:
            inside = inside & (F.col("key") > lits[at // 2 - 1])
        if at // 2 < len(lits):
            inside = inside & (F.col("key") < lits[at // 2])
    raise RuntimeError("the pivots don't narrow the keys down")


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank`` by ascending key: tasks number their own stretch of the order, after the rows of earlier ones."""
    path = new_output_path(rows.sparkSession, "ranked")
    place = F.monotonically_increasing_id()  # the task in the upper bits, the row in the lower 33
    rows.repartitionByRange("key").sortWithinPartitions("key").withColumn("place", place).write.parquet(path)
    sorted_rows = rows.sparkSession.read.parquet(path).withColumn("task", F.shiftright("place", 33))
    sizes = sorted_rows.groupBy("task").agg(F.count("*").alias("n"))  # one row for each task that wrote
    offsets = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("earlier"))
    return sorted_rows.join(measured(offsets), "task").withColumn("rank", F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest: int = 1,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) for each row of ``docs``; rank is null for those that aren't drawn.

    Of the rows with at least ``least_words`` features, floor(``percent`` / 100 of them) are drawn: those with
    the highest score, the smaller id on ties. Null texts have no features and weight 0; a null id comes
    first on ties; rows that repeat an id and score are drawn one by one. An empty ``docs`` gives an
    empty result; an empty ``target`` counts as one that uses all buckets alike. Other columns are not read.
    """
    gain = gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_text_col, buckets, longest))
    rows = weighed(docs, gain, id_col, text_col, longest).withColumn("score", F.col("weight") + _noise(seed))
    rows = cut_lineage(rows.withColumn("key", F.when(F.col("n_features") >= least_words, F.struct((-F.col("score")).alias("s"), "id"))))
    keyed = rows.filter(F.col("key").isNotNull())
    k = keyed.count() * percent // 100
    out = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not k:
        return rows.select(*out, F.lit(None).cast("long").alias("rank"))
    wins = F.coalesce(F.col("key") <= kth_key(keyed.select("key"), k, seed), F.lit(False))
    drawn = _ranked(rows.filter(wins)).select(*out, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))
    return rows.filter(~wins).select(*out, F.lit(None).cast("long").alias("rank")).union(drawn)
