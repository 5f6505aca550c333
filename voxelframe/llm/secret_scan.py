"""Secrets in texts: known forms by pattern, random strings by how badly a tokenizer compresses them.

A byte-pair vocabulary writes words and names in few tokens and random strings in many. A string
with few characters per token is reported unless it is a digest or an identifier that is known to
look random.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Hexadecimal digits of 64, 128, 160, 224, 256, 384 and 512 bits.
_DIGEST_SIZES = (16, 32, 40, 56, 64, 96, 128)
_DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
#: Words in one case or capitalised, each with a number after it or not, joined by marks.
_NAME = re.compile(r"[/_=+-]*((([A-Z]?[a-z]+|[A-Z]+)[0-9]*|[0-9]+)([/_=+-]+|$))+")
_WORD = re.compile(r"[A-Za-z]{4,}")

#: How tiktoken splits text before it looks up the ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def is_known(string: str) -> bool:
    """True for digests and UUIDs, which are no secrets though they look random."""
    return bool(len(string) in _DIGEST_SIZES and _DIGEST.fullmatch(string) or _UUID.fullmatch(string))


def is_random(string: str, vocabulary: tiktoken.Encoding, chars_a_token: float) -> bool:
    """True if the vocabulary writes ``string`` with fewer than ``chars_a_token`` characters per token.

    Numbers, marks and abbreviations take many tokens in harmless names too, so a name is judged by its
    longer words, and is not random if they are less than half of it.
    """
    if len(string) >= chars_a_token * len(vocabulary.encode_ordinary(string)):
        return False
    if not _NAME.fullmatch(string):
        return True
    words = _WORD.findall(string)
    size = sum(map(len, words))
    return 2 * size >= len(string) and size < chars_a_token * sum(len(vocabulary.encode_ordinary(w)) for w in words)


def find_secrets(text: str | None, vocabulary: tiktoken.Encoding, chars_a_token: float = 2.0) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by ``KINDS``.

    ``assign``: a password, secret, token or API key given a value of 8 characters or more;
    ``access``: an access key id of 16 characters or more; ``hex``: 32 or more lower-case hexadecimal
    digits; ``random``: a string of 16 characters or more with letters that ``is_random`` by
    ``chars_a_token`` and that is not known to be harmless and not part of another span.
    """
    if not text:
        return []
    low = text.lower()
    spans = [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if any(k in low for k in _KEYWORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    for m in _STRING.finditer(text):
        a, b = m.span()
        if not is_known(m[0]) and not any(x < b and a < y for _, x, y in spans):
            if is_random(m[0], vocabulary, chars_a_token):
                spans.append(("random", a, b))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file, read once where the query is planned; it has the size of a vocabulary."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def secret_spans(text: Column, ranks: bytes, chars_a_token: float = 2.0) -> Column:
    """``find_secrets`` of a text column as an array of structs; a null text has none."""
    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(ranks)
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, vocabulary, chars_a_token)] for t in texts], dtype=object)
    return of(text)


def scan(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for each row of ``docs``; repeated rows are scanned each, other columns are not read."""
    return docs.select(F.col(id_col), secret_spans(F.col(text_col), ranks).alias("spans"))


def redact(docs: DataFrame, ranks: bytes, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span, or run of overlapping spans, replaced by ``mark``; null texts stay null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        vocabulary, out = _vocabulary(ranks), []
        for text in texts:
            spans, parts, at = find_secrets(text, vocabulary), [], 0
            for _, a, b in spans:
                if a >= at:
                    parts += [text[at:a], mark]
                at = max(at, b)
            out.append("".join([*parts, text[at:]]) if spans else text)
        return pd.Series(out, dtype=object)
    return docs.withColumn(text_col, clean(F.col(text_col)))
