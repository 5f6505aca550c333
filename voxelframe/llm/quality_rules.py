"""Text quality by a sparse ensemble of rules.

A small random forest is grown on text statistics of labelled documents. Every path from a root to a
node is a conjunctive rule; a lasso logistic regression on the rules keeps the few that matter. The
rules and their weights become one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.session import cut_lineage

STATISTICS = ("log_words", "word_length", "letters", "capitals", "digits", "stops", "marks", "bars", "breaks", "beyond_ascii",
              "marked_words", "distinct_words", "top_word", "distinct_lines")


def _classes() -> np.ndarray:
    """Which of the counted classes each byte belongs to."""
    byte, groups = np.arange(256), [b"", b"", b"0123456789", b".,;:'\"-()", b"!?*#$%&@^~=+<>[]{}\\/_`", b"|", b"\n", b"", b" \t\n\v\f\r"]
    table = np.stack([np.isin(byte, list(g)) for g in groups], axis=1)
    table[:, 1] = (byte >= 65) & (byte <= 90)
    table[:, 0] = table[:, 1] | (byte >= 97) & (byte <= 122)
    table[:, 7] = byte >= 128
    return table.astype(float)


_CLASSES = _classes()
_SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.M)
_MARKED = re.compile(rb"[!*#$%&@|]\s")


def measure(text: bytes) -> tuple[float, ...]:
    """The ``STATISTICS`` of one UTF-8 text, all 0 if it has no words; shares are of bytes, words or lines."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, counts = len(text), Counter(words)
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    lines = [x for x in text.split(b"\n") if x]
    return (float(np.log1p(len(words))), (n - of[8]) / len(words), of[0] / n, of[1] / max(1.0, of[0]), *(of[2:8] / n),
            len(_MARKED.findall(text)) / len(words), len(counts) / len(words), max(counts.values()) / len(words), len(set(lines)) / max(1, len(lines)))


def statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of a text column; a null text counts as empty."""
    @F.arrow_udf(", ".join(f"{s} double" for s in STATISTICS))
    def of(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t or b"") for t in texts.cast(pa.large_binary()).to_pylist()], float).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=list(STATISTICS))
    return of(text)


@dataclass(frozen=True)
class Rule:
    """Conditions (statistic, is above, limit) that must all hold, and what they add to the log-odds."""
    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, stats: str) -> Column:
        return reduce(Column.__and__, (F.col(f"{stats}.{name}") > limit if above else F.col(f"{stats}.{name}") <= limit
                                       for name, above, limit in self.conditions))


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, stats: str) -> Column:
        """Probability of good quality, as an expression over the struct column ``stats``."""
        odds = sum((F.when(r.holds(stats), r.weight).otherwise(0.0) for r in self.rules), F.lit(self.intercept))
        return 1.0 / (1.0 + F.exp(-odds))


def tree_rules(printed: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path from a root to a node of a printed forest, with one limit for each statistic and side."""
    found, path = set(), []
    for indent, feature, above, limit in _SPLIT.findall(printed):
        path = [p for p in path if p[0] < len(indent)] + [(len(indent), STATISTICS[int(feature)], above == ">", float(limit))]
        tight: dict[tuple[str, bool], float] = {}
        for _, name, up, x in path:
            tight[name, up] = (max if up else min)(x, tight.get((name, up), x))
        found.add(tuple(sorted((name, up, x) for (name, up), x in tight.items())))
    return found


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Learn rules from about ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows with a null label are left out. Labels of one class only, or none, give a model without
    rules whose score is that class's smoothed share. Only ids, texts and labels are read.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    n, good = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < n:
        return RuleModel((), float(np.log((good + 1) / (n - good + 1))))
    chosen = known.filter(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, max_rows / n) * (1 << 30)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = cut_lineage(rows.select("label", statistics(F.col("text")).alias("stats")))
    if rows.select("label").distinct().count() < 2:
        return RuleModel((), float(np.log((good + 1) / (n - good + 1))))
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows.select("label", "stats.*"))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed).fit(features)
    rules = [Rule(c) for c in sorted(tree_rules(forest.toDebugString))]
    if not rules:
        return RuleModel((), float(np.log(good / (n - good))))
    held = rows.select("label", F.array(*(r.holds("stats").cast("double") for r in rules)).alias("held"))
    held = cut_lineage(held.select("label", array_to_vector("held").alias("features")))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50).fit(held)
    return RuleModel(tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w), float(lasso.intercept))


def score(docs: DataFrame, model: RuleModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the column ``into``, new or replaced: the probability that each whole text is good.

    Null and empty texts get a score too.
    """
    packed = docs.select(F.struct("*").alias("row"), statistics(F.col(text_col)).alias("stats"))
    scored = packed.select("row", model.score("stats").alias("score"))
    return scored.select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() != into.lower()), F.col("score").alias(into))


def keep(docs: DataFrame, model: RuleModel, least: float, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose score is below ``least``."""
    packed = docs.select(F.struct("*").alias("row"), statistics(F.col(text_col)).alias("stats"))
    return packed.filter(model.score("stats") >= least).select("row.*")
