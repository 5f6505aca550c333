"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece there is one last token of its encoding: the one token that ends there and
may follow the last token of the prefix before it. Two tokens may follow each other if merging their
bytes leaves both as they are. The table of last tokens gives the ids by walking back from the end. It
stays right for all prefixes when bytes are appended, so an edit costs work only from where it starts.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.llm.parts import PartEncoder, gather

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII alone, for which the standard library's expressions are faster.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
_PAIRS_REMEMBERED = 1 << 20
_TAILS_REMEMBERED = 1 << 18
_TAIL = 4


class Vocabulary:
    """Tokens by rank, the lengths of those that end in given bytes, and which tokens may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {i: t for t, i in ranks.items()}
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary needs every single byte")
        self.halves, self.follows, self.ending = {}, {}, {}
        #: When a token's merge takes place; single bytes are there from the start.
        self.made = {i: i if len(t) > 1 else -1 for i, t in self.tokens.items()}
        #: Tokens that merges lead to; others can only be a whole piece.
        self.usable = {t: i for t, i in ranks.items() if self.reachable(i)}
        self.long_ends = defaultdict(set)
        for t in self.usable:
            if len(t) > _TAIL:
                self.long_ends[t[-_TAIL:]].add(len(t))

    def lengths(self, tail: bytes) -> list[int]:
        """Lengths of the tokens that may end a text whose last bytes are ``tail``, longest first."""
        if len(self.ending) >= _TAILS_REMEMBERED:
            self.ending.clear()
        found = sorted(self.long_ends.get(tail, ()), reverse=True) + [n for n in range(len(tail), 0, -1) if tail[-n:] in self.usable]
        self.ending[tail] = found
        return found

    def split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte and for one that no merges lead to."""
        if token not in self.halves:
            t, found = self.tokens[token], None
            for i in range(len(t) - 1, 0, -1):
                a, b = self.ranks.get(t[:i]), self.ranks.get(t[i:])
                if a is not None and b is not None and max(self.made[a], self.made[b]) < token and self.reachable(a) and self.reachable(b) and self._stay(a, b, token):
                    found = a, b
                    break
            self.halves[token] = found
        return self.halves[token]

    def reachable(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self.split(token) is not None

    def _stay(self, a: int, b: int, until: int) -> bool:
        """Whether no merge that comes before rank ``until`` joins bytes of ``a`` and ``b``.

        This goes back in time. The two tokens at the border stood there until one of them was merged
        away; had their own merge a lower rank, it would have come first. Of equal merges the left one comes first.
        """
        rank_of, tokens, made, halves = self.ranks.get, self.tokens, self.made, self.halves
        while True:
            joined = rank_of(tokens[a] + tokens[b])
            if joined is not None and joined < until:
                return False
            if made[a] > made[b]:
                until, a = a, (halves.get(a) or self.split(a))[1]
            elif made[b] >= 0:
                until, b = b + 1, (halves.get(b) or self.split(b))[0]
            else:
                return True

    def may_follow(self, a: int, b: int) -> bool:
        """Whether the bytes of ``a`` and ``b`` together are encoded as these two tokens."""
        known = self.follows.get(a << 32 | b)
        if known is None:
            if len(self.follows) >= _PAIRS_REMEMBERED:
                self.follows.clear()
            known = self.follows[a << 32 | b] = self._stay(a, b, sys.maxsize)
        return known


class Piece:
    """The last token of every prefix of some bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is known of the earlier prefixes stays."""
        v, last, data = self.vocabulary, self.last, self.data + more
        token_of, ending, follows = v.usable.get, v.ending.get, v.follows.get
        for end in range(len(last) + 1, len(data) + 1):
            tail = data[max(0, end - _TAIL):end]
            for n in ending(tail) or v.lengths(tail):
                start = end - n
                token = token_of(data[start:end]) if start >= 0 else None
                if token is not None:
                    if not start:
                        break
                    fits = follows(last[start - 1] << 32 | token)
                    if fits or fits is None and v.may_follow(last[start - 1], token):
                        break
            last.append(token)
        self.data = data

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of bytes ``start`` to ``end``; only prefixes from ``start`` on are done again."""
        rest = new + self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(rest)

    def ids(self) -> list[int]:
        out, end, last, tokens = [], len(self.data), self.last, self.vocabulary.tokens
        while end:
            token = last[end - 1]
            out.append(token)
            end -= len(tokens[token])
        return out[::-1]


class Splitter:
    """Cuts texts by the split pattern, with the character classes of tiktoken's version of Unicode.

    A character that the regex library puts in another class is split as a stand-in of the right class."""

    def __init__(self):
        ranks = {bytes([b]): b for b in range(256)} | {bytes([b]) + t: 256 + 3 * b + i for b in range(128, 256) for i, t in enumerate((b"a", b"1", b"!"))}
        self.library = tiktoken.Encoding("classes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern, self.ascii, self.seen, self.stand_ins = regex.compile(PATTERN), re.compile(ASCII_PATTERN, re.ASCII), set(), {}

    def _learn(self, c: str) -> None:
        for stand_in, follower in (("é", "a"), ("½", "1"), ("§", "!")):
            together = len(self.library.encode_ordinary(c + follower)) == len(c.encode())
            if together and len(self.pattern.findall(c + follower)) > 1:
                self.stand_ins[ord(c)] = stand_in
        self.seen.add(c)

    def classes(self, text: str) -> str:
        """``text`` with stand-ins, of the same length."""
        if text.isascii():
            return text
        for c in set(text) - self.seen:
            self._learn(c)
        return text.translate(self.stand_ins) if self.stand_ins else text

    def __call__(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii.findall(text)
        as_split = self.classes(text)
        if as_split == text:
            return self.pattern.findall(text)
        return [text[m.start():m.end()] for m in self.pattern.finditer(as_split)]


class Encoder:
    """Ids of texts; every distinct piece is encoded once and remembered."""

    def __init__(self, rank_file: bytes):
        self.vocabulary = Vocabulary({base64.b64decode(t): int(i) for t, i in map(bytes.split, rank_file.splitlines()) if t})
        self.split, self.parts = Splitter(), PartEncoder(self._pieces, most=600_000, at_once=1 << 16)
        tokens = [self.vocabulary.tokens.get(i, b"") for i in range(max(self.vocabulary.tokens) + 1)]
        self.bytes, self.sizes = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens])

    def _pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of many pieces in order of their bytes, so that each goes on from the prefix it shares with the one before."""
        data, out, table = [p.encode() for p in pieces], [[]] * len(pieces), Piece(self.vocabulary)
        for i in sorted(range(len(data)), key=data.__getitem__):
            whole = self.vocabulary.ranks.get(data[i])
            if whole is None:
                shared = 0
                for x, y in zip(table.data, data[i]):
                    if x != y:
                        break
                    shared += 1
                del table.last[shared:]
                table.data = data[i][:shared]
                table.append(data[i][shared:])
            out[i] = table.ids() if whole is None else [whole]
        return out

    def piece(self, piece: str) -> list[int]:
        return self._pieces([piece])[0]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids end, and the ids of all of them."""
        return self.parts(texts, lambda some: pa.array([self.split(t) for t in some.to_pylist()], pa.list_(pa.string())))

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.bytes, self.sizes, ids)[1].tobytes()


class EditedText:
    """A text with its ids, which are encoded anew only around an edit."""

    def __init__(self, encoder: Encoder, text: str = ""):
        self.encoder, self.text, self.ends, self.ids_of = encoder, text, [], []
        self._fill(0, 0, len(text), [], [])

    def _fill(self, kept: int, at: int, same_from: int, later_ends: list[int], later_ids: list[list[int]]) -> None:
        """Split from ``at`` until a cut past ``same_from`` is one of the later ones, and go on with those."""
        as_split, ends, ids = self.encoder.split.classes(self.text), self.ends[:kept], self.ids_of[:kept]
        places = {end: i for i, end in enumerate(later_ends)}
        while at < len(as_split) and not (at >= same_from and at in places):
            end = self.encoder.split.pattern.match(as_split, at).end()
            ends.append(end)
            ids.append(self.encoder.piece(self.text[at:end]))
            at = end
        after = places.get(at, len(later_ends)) + 1 if at < len(as_split) else len(later_ends)
        self.ends, self.ids_of = ends + later_ends[after:], ids + later_ids[after:]

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of characters ``start`` to ``end``.

        How a piece is cut depends on at most two characters after it, so pieces that end earlier stay."""
        kept = bisect_right(self.ends, start - 2)
        moved = len(new) - (end - start)
        later = bisect_left(self.ends, end)
        later_ends, later_ids = [e + moved for e in self.ends[later:]], self.ids_of[later:]
        self.text = self.text[:start] + new + self.text[end:]
        self._fill(kept, self.ends[kept - 1] if kept else 0, start + len(new), later_ends, later_ids)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def ids(self) -> list[int]:
        return [i for part in self.ids_of for i in part]


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(rank_file)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file, read once where the query is planned; it has the size of a vocabulary."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded(text: Column, rank_file: bytes) -> Column:
    """The ids of a text column as little-endian unsigned 32-bit integers. Null and empty texts have none."""
    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        ends, ids = _encoder(rank_file)(pc.fill_null(texts, ""))
        return pa.array([ids[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())
    return of(text)


def decoded(ids: Column, rank_file: bytes) -> Column:
    """The bytes of encoded ids; null for null."""
    @F.arrow_udf("binary")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([_encoder(rank_file).decode(np.frombuffer(x.as_py(), "<u4")) if x.is_valid else None for x in column], pa.binary())
    return of(ids)


def encode(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) for each row of ``docs``; repeated rows are encoded each, other columns are not read."""
    return docs.select(F.col(id_col), encoded(F.col(text_col), rank_file).alias("ids"))
