"""Token ids in compressed files that decode in parallel.

A file is a Parquet table of segments. A segment holds the ids of consecutive documents, coded by a
range asymmetric numeral system (rANS): one static frequency table serves all blocks of the segment,
each block is coded by itself in interleaved lanes, and the block's entry in the segment (where its
words start, the lanes' final states, a checksum of its ids) is a checkpoint at which decoding can begin.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voxelframe.llm.parts import PartEncoder
from voxelframe.llm.tables import measured

SCALE_BITS = 20
LANES = 2048
_MARKS = ".,;:!?*#$%&|"
BLOCK_IDS = 1 << 19
SEGMENT_IDS = 1 << 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, which are numbers of a vocabulary, and their frequencies, at least 1 each, scaled to sum to 2^SCALE_BITS."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    scaled = np.maximum(1, counts * ((1 << SCALE_BITS) - len(symbols)) // counts.sum()).astype(np.int64)
    scaled[np.argmax(counts)] += (1 << SCALE_BITS) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_block(places: np.ndarray, scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(final states, words) of one block; ``places`` are positions in the frequency table.

    Lane i codes every LANES-th id from i on. The lanes work in step, from the last ids to the first,
    and a lane whose state would grow too large gives its low half away as a word.
    """
    freq, start = scaled.astype(np.uint64), np.concatenate([[0], np.cumsum(scaled[:-1], dtype=np.uint64)]).astype(np.uint64)
    states, words = np.full(LANES, _LOW), []
    for i in range((len(places) - 1) // LANES * LANES, -1, -LANES):
        p = places[i:i + LANES]
        x, f = states[:len(p)], freq[p]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        states[:len(p)] = (whole << _SCALE) + (x - whole * f) + start[p]
    return states, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)


def decode_block(states: np.ndarray, words: np.ndarray, n: int, scaled: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ``n`` positions of one block; ``slots`` gives the position of each of the 2^SCALE_BITS values."""
    freq, start = scaled.astype(np.uint64), np.concatenate([[0], np.cumsum(scaled[:-1], dtype=np.uint64)]).astype(np.uint64)
    states, out, at = states.copy(), np.empty(n, slots.dtype), 0
    for i in range(0, n, LANES):
        x = states[:min(LANES, n - i)]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        p = slots[slot]
        out[i:i + LANES] = p
        x = freq[p] * (x >> _SCALE) + slot - start[p]
        low = np.flatnonzero(x < _LOW)
        x[low] = x[low] << _WORD | words[at:at + len(low)]
        at += len(low)
        states[:len(x)] = x
    return out


def encode_segment(ids: np.ndarray) -> dict:
    """Frequency table and blocks of a segment's ids, as bytes."""
    if not len(ids):
        return {"symbols": b"", "frequencies": b"", "blocks": []}
    symbols, scaled = frequencies(ids)
    places, blocks = np.zeros(int(symbols[-1]) + 1, np.int64), []
    places[symbols] = np.arange(len(symbols))
    places = places[ids]
    for i in range(0, len(ids), BLOCK_IDS):
        states, words = encode_block(places[i:i + BLOCK_IDS], scaled)
        part = ids[i:i + BLOCK_IDS].astype("<u4")
        blocks.append({"n_ids": len(part), "states": states.astype("<u8").tobytes(), "words": words.astype("<u4").tobytes(), "crc32": zlib.crc32(part)})
    return {"symbols": symbols.astype("<u4").tobytes(), "frequencies": scaled.astype("<u4").tobytes(), "blocks": blocks}


def decode_segment(segment: dict, only: int | None = None) -> np.ndarray:
    """The ids of a segment, or of one of its blocks; a block that fails its checksum is an error."""
    symbols, scaled = (np.frombuffer(segment[k], "<u4") for k in ("symbols", "frequencies"))
    slots, out = np.repeat(np.arange(len(symbols), dtype=np.uint32), scaled), [np.zeros(0, np.uint32)]
    for b in segment["blocks"] if only is None else [segment["blocks"][only]]:
        ids = symbols[decode_block(np.frombuffer(b["states"], "<u8"), np.frombuffer(b["words"], "<u4"), b["n_ids"], scaled, slots)]
        if zlib.crc32(ids.astype("<u4")) != b["crc32"]:
            raise ValueError("a block of token ids is damaged")
        out.append(ids)
    return np.concatenate(out)


class TextEncoder:
    """Ids of UTF-8 texts: word by word if the tokenizer lower-cases and drops white space, else text by text."""

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.parts = PartEncoder(self._word_ids)
        whole, *words = self._ids([" A, b\nC", "a,", "b", "c"])
        self.by_word = whole == sum(words, [])
        vocabulary = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        """Words of letters, with marks after them or not, are encoded as one text: each run of either ends
        with a token that says so. Other words, and all if the ends don't add up, are encoded one by one."""
        runs = [w.isalpha() or 2 * w.rstrip(_MARKS).isalpha() for w in words]
        plain = [w for w, n in zip(words, runs) if n]
        ids = self._ids([" ".join(plain)])[0]
        last = np.flatnonzero(self.is_end[ids])
        if len(last) != sum(runs):
            return self._ids(words)
        ends = [0, *(last[np.cumsum([n for n in runs if n]) - 1] + 1).tolist()] if plain else [0]
        joined, single = (ids[a:b] for a, b in zip(ends, ends[1:])), iter(self._ids([w for w, n in zip(words, runs) if not n]))
        return [next(joined if n else single) for n in runs]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids end, and the ids of all of them. Text like a special token keeps its case."""
        if self.by_word:
            return self.parts(texts, lambda t: pc.ascii_split_whitespace(pc.if_else(pc.match_substring(t, "<|"), t, pc.ascii_lower(t))))
        found = self._ids(texts.to_pylist())
        return np.cumsum([len(f) for f in found]), np.concatenate([np.zeros(0, "<u4"), *(np.array(f, "<u4") for f in found)])


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> TextEncoder:
    return TextEncoder(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> bytes:
    """The tokenizer file, read once where the query is planned; it has the size of a vocabulary."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


_SEGMENT = pa.struct([("n_ids", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])


def _segments(vocabulary: bytes, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        end, ids, coded, held = np.uint32(end_id), [], [], 0

        def segment() -> pa.RecordBatch:
            flat = np.concatenate(coded)
            found = encode_segment(flat)
            columns = {"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "before": pa.array([before], pa.int64()),
                       "n_ids": pa.array([len(flat)], pa.int64()), "docs": pa.array([[x.as_py() for x in ids]], pa.list_(kind)),
                       "lengths": pa.array([[len(c) for c in coded]], pa.list_(pa.int32())),
                       "symbols": pa.array([found["symbols"]], pa.binary()), "frequencies": pa.array([found["frequencies"]], pa.binary()),
                       "blocks": pa.array([found["blocks"]], pa.list_(_SEGMENT))}
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            kind = batch.column(0).type
            for i in range(0, batch.num_rows, 2000):
                rows = batch.slice(i, 2000)
                ends, flat = _encoder(vocabulary)(pc.fill_null(rows.column(1), ""))
                for doc, a, b in zip(rows.column(0), [0, *ends], ends):
                    ids.append(doc)
                    coded.append(np.append(flat[a:b], end))
                    held += len(coded[-1])
                    if held >= SEGMENT_IDS:
                        yield segment()
                        number, before, ids, coded, held = number + 1, before + held, [], [], 0
        if ids:
            yield segment()
    return write


def write_tokens(docs: DataFrame, path: str, vocabulary: bytes, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each and write the ids in ascending order of the documents' ids.

    Null and empty texts have the end id only; null ids come first; rows that repeat an id follow
    each other by text. An empty table gives an empty file. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(tasks, "id").sortWithinPartitions("id", "text").mapInArrow(
        _segments(vocabulary, end_id), f"part int, number int, before long, n_ids long, docs array<{kind}>, lengths array<int>, symbols binary, "
        "frequencies binary, blocks array<struct<n_ids:int,states:binary,words:binary,crc32:long>>").write.parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) for each document of a file: the number of ids before it, and its own as
    little-endian unsigned 32-bit integers. Segments are decoded in parallel."""
    segments = spark.read.parquet(path)
    sums = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each task that wrote
    parts = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    kind = segments.schema["docs"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = decode_segment({k: row[k].as_py() for k in ("symbols", "frequencies", "blocks")}).astype("<u4")
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                offsets = pa.py_buffer(np.r_[0, ends * 4].astype(np.int32))
                yield pa.RecordBatch.from_arrays([row["docs"].values, pa.array(row["earlier"].as_py() + row["before"].as_py() + ends - lengths),
                                                  pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids.tobytes())])], [id_col, "start", "ids"])

    return segments.join(measured(parts), "part").drop("number", "n_ids").mapInArrow(decode, f"`{id_col}` {kind}, start long, ids binary")
