"""Token ids of texts that are encoded part by part."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa


_ROWS_AT_ONCE = 2000
_PARTS_AT_ONCE = 2000


def gather(table: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries ``which`` of a table of runs with the given ``sizes``: where each ends, after a 0, and their values."""
    each, first = sizes[which], (np.cumsum(sizes) - sizes)[which]
    ends = np.concatenate([[0], np.cumsum(each)])
    return ends, table[np.repeat(first - ends[:-1], each) + np.arange(ends[-1])]


class PartEncoder:
    """Encodes each distinct part once and remembers it, with about ``most`` parts in memory; ``encode`` gets up to ``at_once`` of them."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = 1_000_000, at_once: int = _PARTS_AT_ONCE):
        self.encode, self.most, self.at_once, self.known = encode, most, at_once, {}

    def __call__(self, texts: pa.Array, cut: Callable[[pa.Array], pa.ListArray]) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids end, and the ids of all of them; ``cut`` makes lists of parts of texts."""
        ends, ids, n = [np.zeros(0, np.int64)], [np.zeros(0, "<u4")], 0
        for i in range(0, len(texts), _ROWS_AT_ONCE):
            rows = cut(texts.slice(i, _ROWS_AT_ONCE))
            part_ends, found = self._of(rows.flatten().dictionary_encode())
            ends.append(n + part_ends[rows.offsets.to_numpy()[1:] - rows.offsets[0].as_py()])
            ids.append(found)
            n += len(found)
        return np.concatenate(ends), np.concatenate(ids)

    def _of(self, parts: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        names = parts.dictionary.to_pylist()
        new = [p for p in names if p not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = names
        for i in range(0, len(new), self.at_once):
            some = new[i:i + self.at_once]
            found = self.encode(some)
            ends = [4 * e for e in accumulate(map(len, found), initial=0)]
            ids = np.fromiter(chain.from_iterable(found), "<u4", ends[-1] // 4).tobytes()
            self.known.update(zip(some, (ids[a:b] for a, b in zip(ends, ends[1:]))))
        coded = [self.known[p] for p in names]
        return gather(np.frombuffer(b"".join(coded), "<u4"), np.fromiter((len(c) // 4 for c in coded), np.int64, len(coded)), parts.indices.to_numpy())
