"""Mix sources to target weights by Pareto order sampling, with DataFrame operations only.

Each source gets a target number of words. A document is due target / size-of-source copies, more or
less by its own weight: the whole copies are certain, and for the rest documents are ranked by
random odds divided by inclusion odds. The best ranked are taken until the source's target is met;
where a document no longer fits, the next ones that do go in. The cut is found in histograms of the ranking, so no source is ever sorted or gathered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.llm.tables import measured
from voxelframe.session import cut_lineage

#: How often a source's ranking is gone through for documents that fit what its target still lacks.
FILLS = 4
_RANK_BITS, _STEP_BITS = 48, 12


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: all words shared by weight.

    Sources in code point order, null last, take ``weights`` in turn. A target stops at
    ``most_copies`` times its source's size and the excess is shared again by weight among the rest.
    In ascending order of limit / weight the stopped sources come first, so running sums tell where
    they end. There is one row for each source here, and none of its documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * float(most_copies))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    found = weighed.withColumn("level", level).withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
    common = F.max(F.when(F.col("open"), F.col("level"))).over(all_rows)
    return found.withColumn("target", F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def _with_small(rows: DataFrame, of_sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source, null matching null."""
    right = measured(of_sources.withColumnRenamed("source", "of"))
    return rows.join(right, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _due(most_copies: float) -> Column:
    return F.least(F.lit(float(most_copies)), F.coalesce(F.try_divide(F.col("target") * F.col("weight"), F.col("weighed")), F.lit(0.0)))


def _rank(due: Column, seed: int) -> Column:
    """Random odds divided by inclusion odds, brought to whole numbers below 2^48 in the same order."""
    u = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    p = F.greatest(F.least(due - F.floor(due), F.lit(1 - 1e-9)), F.lit(1e-9))
    q = u / (1 - u) / (p / (1 - p))
    return F.floor(q / (1 + q) * float((1 << _RANK_BITS) - 1))


def _span(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(source, first, last, taken): the stretch of each source's ranked rows that fits its wanted words, by (rank, id).

    ``wanted`` has source, words and ``after``, the place behind which to look; rows with more than ``words``
    are passed over. Histograms of the ranks narrow the end down to a 16-millionth of a source, whose rows are then put in order.
    """
    place = F.struct("rank", "id")
    able = (F.col("size") <= F.col("words")) & (F.col("after").isNull() | (place > F.col("after")))
    near = wanted.select("source", "words", "after", F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("before"))
    shift = _RANK_BITS
    for _ in range(2):
        shift -= _STEP_BITS
        bins = (_with_small(rows, near).filter(able & (F.shiftright("rank", shift + _STEP_BITS) == F.col("prefix")))
                .groupBy("source", "words", "after", "before", F.shiftright("rank", shift).alias("bin")).agg(F.sum("size").alias("held")))
        start = F.col("before") + F.sum("held").over(Window.partitionBy("source").orderBy("bin")) - F.col("held")
        near = cut_lineage(bins.withColumn("start", start).filter("start <= words").groupBy("source", "words", "after")
                           .agg(F.max("bin").alias("prefix"), F.max_by("start", "bin").alias("before")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "id"))
    return (_with_small(rows, near).filter(able & (F.shiftright("rank", shift) == F.col("prefix"))).withColumn("upto", upto)
            .groupBy("source", "words", "after", "prefix", "before").agg(F.max(F.when(F.col("upto") <= F.col("words"), F.struct(place.alias("last"), "upto"))).alias("end"), F.min(place).alias("next"))
            .select("source", F.struct(F.col("after").alias("after"), F.col("words").alias("most"), F.coalesce("end.last", F.struct((F.col("next.rank") - 1).alias("rank"), F.col("next.id").alias("id"))).alias("last")).alias("span"),
                    F.coalesce("end.upto", "before").alias("taken")))


def _spans(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(source, spans): stretches of each source's ranking that together come near its wanted words.

    The first ends before the row that no longer fits. The next ones go on behind it with the rows that
    fit what is missing, so that one long document at the end doesn't leave a gap of its own size.
    """
    none = F.lit(None).cast(rows.select(F.struct("rank", "id").alias("p")).schema["p"].dataType)
    todo, found = cut_lineage(wanted.select("source", "words", none.alias("after"))), []
    for _ in range(FILLS):
        span = cut_lineage(_span(rows, todo))
        found.append(span.select("source", "span"))
        todo = _with_small(todo.select("source", "words"), span).select("source", (F.col("words") - F.col("taken")).alias("words"), F.col("span.last").alias("after")).filter("words >= 1")
        todo = cut_lineage(todo)
    return reduce(DataFrame.union, found).groupBy("source").agg(F.collect_list("span").alias("spans"))


def _plan(docs: DataFrame, weights: Sequence[float], most_copies: float, id_col: str, source_col: str, text_col: str,
          weight: Column | None, seed: int) -> tuple[DataFrame, DataFrame]:
    """The slim rows (id, source, weight, size) and what to take, one row for each source."""
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   (F.lit(1.0) if weight is None else weight.cast("double")).alias("weight"), word_count(F.col(text_col)).alias("size")))
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("weight")).alias("weighed"))
    targets = source_targets(sums.select("source", "source_size"), weights, most_copies)
    plan = cut_lineage(_with_small(sums.select("source", "weighed"), targets))
    due = _due(most_copies)
    ranked = _with_small(rows, plan).select("id", "source", "size", "target", F.floor(due).alias("whole"), _rank(due, seed).alias("rank"))
    wanted = ranked.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("whole")).alias("certain")).select(
        "source", F.greatest(F.col("target") - F.col("certain"), F.lit(0.0)).alias("words"))
    spans = _spans(cut_lineage(ranked.filter(F.col("whole") < most_copies).select("id", "source", "size", "rank")), wanted)
    full = plan.join(spans.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return rows, cut_lineage(full)


def _copies(most_copies: float, seed: int) -> Column:
    due = _due(most_copies)
    place = F.struct(_rank(due, seed).alias("rank"), F.col("id"))
    inside = F.exists("spans", lambda s: (F.col("size") <= s["most"]) & (s["after"].isNull() | (place > s["after"])) & (place <= s["last"]))
    chosen = (F.floor(due) < most_copies) & F.coalesce(inside, F.lit(False))
    return (F.floor(due) + chosen.cast("int")).cast("int")


def taken_words(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", weight: Column | None = None, seed: int = 11) -> DataFrame:
    """(id, source, size, source_size, target, copies, taken) for each row of ``docs``.

    ``size`` counts words and ``taken`` is copies times size. ``weight`` may raise or lower a
    document's chance within its source; without it all chances in a source are equal. Null texts
    have size 0, null sources are one source, and rows that repeat an id are taken or left together.
    The same rows and seed give the same mix, however they are partitioned. Other columns are not read.
    """
    rows, plan = _plan(docs, weights, most_copies, id_col, source_col, text_col, weight, seed)
    return (_with_small(rows, plan).withColumn("copies", _copies(most_copies, seed))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text", weight: Column | None = None, seed: int = 11) -> DataFrame:
    """``docs`` with every row as often as ``taken_words`` takes it, in all its columns."""
    _, plan = _plan(docs, weights, most_copies, id_col, source_col, text_col, weight, seed)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       (F.lit(1.0) if weight is None else weight.cast("double")).alias("weight"))
    return (_with_small(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), _copies(most_copies, seed))))).select("row.*")
