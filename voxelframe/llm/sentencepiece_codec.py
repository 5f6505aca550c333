"""SentencePiece encoding and decoding with the tokenizers library.

The model file is parsed here and rebuilt as a tokenizers pipeline: its normaliser, the blank marker,
its scores (as unigram weights, or as the merges they rank) and the fallback to bytes. Texts are cut
at blanks where no piece can span one, so a worker encodes each distinct part once, in threads, and
checks it against the SentencePiece library.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from voxelframe.llm.parts import PartEncoder, gather

BLANK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value, shift = 0, 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield key >> 3, data[at:at + size]
            at += size


def parse_model(model: bytes) -> dict:
    """Pieces as (text, score, kind), and the settings that encoding needs, by their protobuf field numbers."""
    out = {"pieces": [], "type": UNIGRAM, "byte_fallback": False, "charsmap": b"", "dummy_prefix": True, "squeeze": True, "escape": True, "suffix": False}
    for number, value in _fields(model):
        if number == 1:
            piece = dict(_fields(value))
            out["pieces"].append((piece.get(1, b"").decode(), struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            out |= {"type": trainer.get(3, UNIGRAM), "byte_fallback": bool(trainer.get(35, 0)), "suffix": bool(trainer.get(24, 0))}
        elif number == 3:
            norm = dict(_fields(value))
            out |= {"charsmap": norm.get(2, b""), "dummy_prefix": bool(norm.get(3, 1)), "squeeze": bool(norm.get(4, 1)), "escape": bool(norm.get(5, 1))}
    return out


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, best score first."""
    known = {p: s for p, s, kind in pieces if kind in (NORMAL, USER_DEFINED)}
    found = [(-score, known[p[:i]] + known[p[i:]], p[:i], p[i:]) for p, score in known.items()
             for i in range(1, len(p)) if p[:i] in known and p[i:] in known]
    return [(a, b) for _, _, a, b in sorted(found, key=lambda x: (x[0], -x[1]))]


def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizers pipeline that encodes and decodes as the SentencePiece model does."""
    m = parse_model(model)
    if m["type"] not in (UNIGRAM, BPE) or m["suffix"] or not m["escape"]:
        raise ValueError("only unigram and BPE models with the blank marker before words are supported")
    pieces = m["pieces"]
    unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
    if m["type"] == BPE:
        core = models.BPE({p: i for i, (p, _, _) in enumerate(pieces)}, _merges(pieces), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=m["byte_fallback"])
    else:
        core = models.Unigram([(p, s) for p, s, _ in pieces], unknown, m["byte_fallback"])
    t = Tokenizer(core)
    steps = [normalizers.Precompiled(m["charsmap"])] if m["charsmap"] else []
    steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()] if m["squeeze"] else []
    steps += [normalizers.Prepend(BLANK)] if m["dummy_prefix"] else []
    t.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", BLANK)])
    if not spans_blanks(m):
        t.pre_tokenizer = pre_tokenizers.Split(Regex(f"{BLANK}*[^{BLANK}]+|{BLANK}+"), "isolated")
    t.add_tokens([AddedToken(p, normalized=False) for p, _, kind in pieces if kind == USER_DEFINED])
    t.decoder = decoders.Sequence([decoders.Replace(BLANK, " "), decoders.ByteFallback(), decoders.Fuse()] + ([decoders.Strip(" ", 1, 0)] if m["dummy_prefix"] else []))
    return t


def spans_blanks(model: dict) -> bool:
    """Whether a piece has a blank after another character, so that texts can't be cut at blanks."""
    return any(BLANK in p.lstrip(BLANK) for p, _, kind in model["pieces"] if kind in (NORMAL, USER_DEFINED))


class Codec:
    """Encodes texts part by part in threads, and checks each part against the SentencePiece library."""

    def __init__(self, model: bytes):
        m = parse_model(model)
        self.tokenizer, self.library = build_tokenizer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cut = m["dummy_prefix"] and not (m["squeeze"] or m["charsmap"] or spans_blanks(m) or any(k == USER_DEFINED for _, _, k in m["pieces"]))
        self.parts, self.differing = PartEncoder(self._ids), 0
        written = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(BLANK, " ").encode() for p, _, kind in m["pieces"]]
        self.bytes, self.sizes = np.frombuffer(b"".join(written), np.uint8), np.array([len(w) for w in written])
        self.prefix = int(m["dummy_prefix"])

    def _ids(self, parts: list[str]) -> list[list[int]]:
        """The ids by the tokenizers library, put right where SentencePiece gives others."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        for i, expected in enumerate(self.library.encode(parts, num_threads=1)):
            if ids[i] != expected:
                self.differing += 1
                ids[i] = expected
        return ids

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """Parts whose ids together are the text's; each stands for itself with one blank before it."""
        if self.cut and not pc.any(pc.match_substring_regex(texts, f"^ |  | $|{BLANK}")).as_py():
            return pc.split_pattern(texts, " ")
        return pa.array([[p[1:] for p in re.findall(" +[^ ]+", f" {t}")] if self.cut and t[-1:] != " " and BLANK not in t else [t] for t in texts.to_pylist()], pa.list_(pa.string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids end, and the ids of all of them.

        The first text is also encoded whole by the SentencePiece library; if its parts' ids differ, texts are no longer cut."""
        ends, ids = self.parts(texts, self._cut)
        if self.cut and len(texts) and self.library.encode(texts[0].as_py()) != ids[:ends[0]].tolist():
            self.cut = False
            return self.parts(texts, self._cut)
        return ends, ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` without the blank put before a text; bytes that are no UTF-8 become replacement characters."""
        text = gather(self.bytes, self.sizes, ids)[1].tobytes().decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec(model: bytes, threads: int = 2) -> Codec:
    """The codec of this worker; ``threads`` counts for the first one that it makes."""
    os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
    return Codec(model)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file, read once where the query is planned; it has the size of a vocabulary."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded(text: Column, model: bytes, threads: int = 2) -> Column:
    """The piece ids of a text column. Null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        ends, ids = codec(model, threads).encode(pc.fill_null(texts, ""))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids.view("<i4")))
    return of(text)


def decoded(ids: Column, model: bytes, threads: int = 2) -> Column:
    """The text of an array of piece ids; null for null."""
    @F.arrow_udf("string")
    def of(lists: pa.Array) -> pa.Array:
        return pa.array((codec(model, threads).decode(r.values.to_numpy()) if r.is_valid else None for r in lists), pa.string())
    return of(ids)


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", threads: int = 2) -> DataFrame:
    """(id, ids) for each row of ``docs``; repeated rows are encoded each, other columns are not read."""
    return docs.select(F.col(id_col), encoded(F.col(text_col), model, threads).alias("ids"))
