"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are linked by a self-join of a binary trie. A trie node is a range of the sorted
fingerprints that share their first bits; pairs of nodes are walked down together, adding up the
bits in which they differ, and a pair is given up as soon as it exceeds the allowed distance.

Two fingerprints within d bits agree in at least one of d + 1 bit blocks, so Spark deals the trie
out by block: every fingerprint is rotated to put each block first, and one task walks the tries of
the block values it holds. A value that very many fingerprints share is walked in groups of bounded
size. Exact copies share a fingerprint and enter the join once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.llm.components import connected_components
from voxelframe.llm.tables import measured
from voxelframe.session import cut_lineage

BITS = 64
HASH_SEED = 42
_ROWS_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint as an unsigned integer.

    A-Z are lower-cased and words are runs without ASCII white space. A bit is set if more than half
    of the shingles' hashes have it. A text of fewer words is one shingle; one without words (null
    or empty) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    last = [e - 1 for e in ends[shingle_words - 1:]] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip([0, *ends], last)), np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _ROWS_AT_ONCE):
        part = np.unpackbits(hashes[i:i + _ROWS_AT_ONCE].astype("<u8").view(np.uint8), bitorder="little")
        ones += part.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """``simhash`` of a text column, as a signed 64-bit integer with the same bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))
    return of(text)


def _merge(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the sets of i[k] and j[k]; every entry of ``parent`` points at its set's smallest member."""
    while True:
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return parent
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)
        while (up := parent[parent]) is not None and not np.array_equal(up, parent):
            parent = up


def trie_sets(codes: np.ndarray, same_bits: int, distance: int) -> np.ndarray:
    """Sets linked within ``distance`` bits among sorted, distinct uint64 ``codes``.

    Only codes that agree in their first ``same_bits`` bits are compared. Returns for each code the
    index of the smallest member of its set. Node pairs whose codes are in one set already are not
    walked further, so a dense group costs about its size and not its square; pairs wait on a stack
    in bounded portions.
    """
    n = len(codes)
    parent = np.arange(n)
    if n < 2:
        return parent
    near = np.flatnonzero(np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance)
    near = near[(codes[near] ^ codes[near + 1]) >> np.uint64(BITS - same_bits) == 0] if same_bits else near
    parent = _merge(parent, near, near + 1)
    first = np.flatnonzero(np.r_[True, codes[1:] >> np.uint64(BITS - same_bits) != codes[:-1] >> np.uint64(BITS - same_bits)]) if same_bits else np.array([0])
    last = np.r_[first[1:], n]
    stack = [(same_bits, first, last, first, last, np.zeros(len(first), np.int8))]
    uneven = np.r_[0, np.cumsum(parent[1:] != parent[:-1])]
    while stack:
        depth, a, a_end, b, b_end, differ = stack.pop()
        if len(a) > _PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(depth, *(x[:half] for x in (a, a_end, b, b_end, differ))), (depth, *(x[half:] for x in (a, a_end, b, b_end, differ)))]
            continue
        joined = (uneven[a] == uneven[a_end - 1]) & (uneven[b] == uneven[b_end - 1]) & (parent[a] == parent[b])
        leaves = (a_end - a == 1) & (b_end - b == 1) & ~joined
        if leaves.any():
            i, j = a[leaves], b[leaves]
            close = np.bitwise_count(codes[i] ^ codes[j]) <= distance
            if close.any():
                parent = _merge(parent, i[close], j[close])
                uneven = np.r_[0, np.cumsum(parent[1:] != parent[:-1])]
        go = ~joined & ~leaves
        if not go.any() or depth == BITS:
            continue
        a, a_end, b, b_end, differ = (x[go] for x in (a, a_end, b, b_end, differ))
        ones = np.r_[0, np.cumsum(codes >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64)]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b  # a node paired with itself has one mixed pair of children, not two
        parts = [(a, a_mid, b, b_mid, differ), (a_mid, a_end, b_mid, b_end, differ), (a, a_mid, b_mid, b_end, differ + 1),
                 tuple(x[other] for x in (a_mid, a_end, b, b_mid, differ + 1))]
        down = [np.concatenate(x) for x in zip(*parts)]
        keep = (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= distance)
        stack.append((depth + 1, *(x[keep] for x in down)))
    return parent


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of distance + 1 blocks that cover the fingerprint."""
    cuts = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _groups(turned: DataFrame, most: int) -> DataFrame:
    """``turned`` (block, value, code) with ``group``: a code is in each group in which it meets others.

    Codes that share a block's value are one group. If there are more than ``most`` of them, they are
    dealt into tiles of half that size, and every two tiles are a group.
    """
    large = cut_lineage(turned.groupBy("block", "value").count().filter(F.col("count") > most)
                        .select("block", "value", F.ceil(2 * F.col("count") / most).alias("tiles")))
    tiled = turned.join(measured(large), ["block", "value"], "left")
    own = F.pmod(F.xxhash64("code"), F.col("tiles"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda t: t != own)
    pairs = F.transform(others, lambda t: F.xxhash64("value", F.least(t, own), F.greatest(t, own)))
    return tiled.select("block", "value", "code", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("group"))


def fingerprint_links(fingerprints: DataFrame, distance: int = 4, most: int = 1 << 22) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    ``fingerprints`` has one column of distinct 64-bit integers. The links span the same sets as all
    close pairs would, with at most one link for each fingerprint and group. Fingerprints that share a
    block may be any part of all: beyond ``most`` they are compared in groups of about that size.
    """
    blocks = _blocks(distance)
    f = F.col(fingerprints.columns[0])
    turned = fingerprints.select(F.explode(F.array(*(F.struct(
        F.lit(i).alias("block"), F.shiftleft(f, a).bitwiseOR(F.shiftrightunsigned(f, BITS - a)).alias("code"),
        F.shiftrightunsigned(F.shiftleft(f, a), BITS - w).alias("value")) for i, (a, w) in enumerate(blocks)))).alias("x")).select("x.*")
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def links(block: int, codes: list[np.ndarray]) -> pa.RecordBatch:
        (a, width), codes = blocks[block], np.sort(np.concatenate(codes))
        parent = trie_sets(codes, width, distance)
        tail = np.flatnonzero(parent != np.arange(len(codes)))
        back = [(x >> np.uint64(a) | x << np.uint64(BITS - a) if a else x).view(np.int64) for x in (codes[tail], codes[parent[tail]])]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in back], ["a", "b"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for b in batches:
            block, group, code = (b.column(name).to_numpy() for name in ("block", "group", "code"))
            first = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (group[1:] != group[:-1])]) if len(code) else []
            for i, j in zip(first, [*first[1:], len(code)]):
                if held and now != (block[i], group[i]):
                    yield links(now[0], held)
                    held = []
                now = block[i], group[i]
                held.append(code[i:j].view(np.uint64))
        if held:
            yield links(now[0], held)

    dealt = _groups(turned, most).repartition(tasks, "block", "value", "group").sortWithinPartitions("block", "group")
    return dealt.select("block", "group", "code").mapInArrow(walk, "a long, b long")


def _sets(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """(id, fingerprint) for each row, and (fingerprint, least, root) with its smallest id and the set it is linked to."""
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = connected_components(fingerprint_links(nodes.select("fingerprint"), distance))
    return prints, nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    distance: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over fingerprints that differ in at most
    ``distance`` bits. Null and empty texts have fingerprint 0 and are linked like any other; rows
    with a repeated or null id are kept, null never being the smallest id. Other columns are not read.
    """
    prints, grouped = _sets(docs, id_col, text_col, shingle_words, distance)
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    of = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(of, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    All columns are kept. If that id repeats in the group, one of its rows stays; a group whose ids are
    all null keeps one row as well. Groups that share an id keep a row each.
    """
    prints, grouped = _sets(docs, id_col, text_col, shingle_words, distance)
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("least").isNull(), "least", "fingerprint")).alias("first"))
    times = prints.groupBy(F.col("id").alias("any_id")).agg(F.count("*").alias("times"))
    kept = first.select(F.col("first.least").alias("kept_id"), F.col("first.fingerprint").alias("kept_print"))
    kept = cut_lineage(kept.join(times, F.col("kept_id").eqNullSafe(F.col("any_id"))).drop("any_id"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("its_text"), F.struct("*").alias("row"))
    same_id = F.col("id").eqNullSafe(F.col("kept_id"))
    once = rows.join(kept.filter("times = 1"), same_id).select("row.*")
    repeated = kept.filter("times > 1")
    if repeated.isEmpty():
        return once
    # an id that repeats doesn't tell its rows apart, so their fingerprints are taken again
    again = rows.join(repeated.select("kept_id"), same_id, "left_semi").withColumn("print", fingerprint(F.col("its_text"), shingle_words))
    again = again.join(repeated, same_id & (F.col("print") == F.col("kept_print"))).groupBy("kept_print").agg(F.any_value("row").alias("row"))
    return once.union(again.select("row.*"))
