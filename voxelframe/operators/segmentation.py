"""Segmentation metrics over whole cases: confusion counts, Dice per case and class, the soft
Dice + cross-entropy loss, class frequencies and label bounding boxes.

Voxel comparisons explode the aligned (truth, prediction) arrays of one case and immediately
count (label, label) pairs with map-side partial aggregation, so the per-class counts come from a
tiny confusion table joined to the class label sets; a class or region k counts a voxel as
positive when its label is in the set of k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.operators.validation import dice
from voxelframe.session import cut_lineage


def current_predictions(predictions: DataFrame, with_probs: bool = False) -> DataFrame:
    """The latest written prediction per (run_id, case_id); an earlier write is replaced."""
    payload = ["pred", "written_at"] + (["probs"] if with_probs else [])
    g = predictions.groupBy("run_id", "case_id").agg(
        F.max_by(F.struct(*payload), "written_at").alias("p"))
    return g.select("run_id", "case_id", *[F.col(f"p.{c}").alias(c) for c in payload])


def scored_cases(predictions: DataFrame, valid_labelled: DataFrame, with_probs: bool = False) -> DataFrame:
    """Current predictions joined to their valid, labelled case, with ``usable`` when the
    prediction has one label per voxel."""
    cur = current_predictions(predictions, with_probs)
    j = cur.join(valid_labelled, "case_id")
    return j.withColumn("usable", F.size("pred") == F.col("n_voxels"))


def pair_counts(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Voxel counts per keys and (true_label, pred_label) pair over usable predictions."""
    u = scored.where("usable").select(*keys, F.explode(F.arrays_zip("seg", "pred")).alias("p"))
    return u.groupBy(*keys, F.col("p.seg").alias("true_label"), F.col("p.pred").alias("pred_label")).agg(
        F.count("*").alias("voxels"))


def class_counts(pairs: DataFrame, class_sets: DataFrame, keys: list[str]) -> DataFrame:
    """tp, fp, fn per keys and class from label-pair counts; every class of the dataset gets a
    row. ``class_sets`` (dataset_id, class_id, labels) is small and broadcast after a size check."""
    cs = class_sets
    j = pairs.join(cs, "dataset_id")
    t_in = F.array_contains("labels", F.col("true_label"))
    p_in = F.array_contains("labels", F.col("pred_label"))
    n = F.col("voxels")
    return j.groupBy(*keys, "class_id").agg(
        F.sum(F.when(t_in & p_in, n).otherwise(0)).alias("tp"),
        F.sum(F.when(p_in & ~t_in, n).otherwise(0)).alias("fp"),
        F.sum(F.when(t_in & ~p_in, n).otherwise(0)).alias("fn"))


def label_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Voxels per run and (true label, predicted label) pair."""
    p = pair_counts(scored, ["run_id"])
    return p.select("run_id", "true_label", "pred_label", "voxels")


def voxel_confusion_counts(scored: DataFrame, class_sets: DataFrame) -> DataFrame:
    """Hard tp, fp, fn per run, dataset and declared class or region."""
    p = pair_counts(scored, ["run_id", "dataset_id"])
    return class_counts(p, class_sets, ["run_id", "dataset_id"]).select(
        "run_id", "dataset_id", "class_id", "tp", "fp", "fn")


def case_dice(scored: DataFrame, class_sets: DataFrame) -> DataFrame:
    """Dice per run, case and class over that case's voxels (NULL on 0/0)."""
    p = pair_counts(scored, ["run_id", "case_id", "dataset_id"])
    c = class_counts(p, class_sets, ["run_id", "case_id", "dataset_id"])
    return c.select("run_id", "case_id", "class_id", dice("tp", "fp", "fn").alias("dice"))


def evaluate_case_predictions(scored: DataFrame, class_sets: DataFrame) -> DataFrame:
    """Case rows, per-class means over cases (case_id NULL) and the overall mean (both NULL).
    Cases are not pooled: each case's Dice weighs the same."""
    # the per-case Dice table is small; checkpoint it so its three uses share one computation
    cd = cut_lineage(case_dice(scored, class_sets))
    case_rows = cd.select("run_id", "case_id", "class_id", "dice",
                          F.when(F.col("dice").isNotNull(), 1).otherwise(0).cast("bigint").alias("n_cases"))
    cls = cd.groupBy("run_id", "class_id").agg(F.avg("dice").alias("dice"), F.count("dice").alias("n_cases"))
    overall = cls.groupBy("run_id").agg(F.avg("dice").alias("dice"), F.count("dice").alias("n_cases"))
    nul_case = F.lit(None).cast("bigint").alias("case_id")
    return case_rows.unionByName(cls.select("run_id", nul_case, "class_id", "dice", "n_cases")).unionByName(
        overall.select("run_id", nul_case, F.lit(None).cast("int").alias("class_id"), "dice", "n_cases"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt_buckets: int = 64,
                    salt_key: str | None = None) -> DataFrame:
    """Exact top ``k`` rows per group, with ``position`` 1..k.

    A first pass keeps the top k within (group, salt) sub-groups, so a group holding a large
    share of the rows is ranked by many tasks; the second pass ranks at most
    ``salt_buckets * k`` survivors per group."""
    salt = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets)) if salt_key else F.lit(0)
    s = df.withColumn("_salt", salt)
    s = s.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))).where(
        F.col("_r") <= k)
    return s.withColumn("position", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int")).where(
        F.col("position") <= k).drop("_salt", "_r")


def worst_cases(scored: DataFrame, class_sets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cases with the lowest mean Dice per run (ties to the smaller case_id)."""
    cd = case_dice(scored, class_sets).groupBy("run_id", "case_id").agg(F.avg("dice").alias("case_mean"))
    cd = cd.where(F.col("case_mean").isNotNull())
    t = top_k_per_group(cd, ["run_id"], [F.col("case_mean").asc(), F.col("case_id").asc()], k, salt_key="case_id")
    return t.select("run_id", "position", "case_id", "case_mean")


def encode_region_targets(valid_labelled: DataFrame, class_table: DataFrame) -> DataFrame:
    """Each labelled voxel once per class or region containing its label."""
    v = valid_labelled.select("case_id", "dataset_id", "x", "y", F.posexplode("seg").alias("v", "label"))
    ct = class_table.select("dataset_id", "label", "class_id")
    j = v.join(ct, ["dataset_id", "label"])
    xy = F.col("y") * F.col("x")
    return j.select("case_id", F.floor(F.col("v") / xy).cast("int").alias("z"),
                    F.floor((F.col("v") % xy) / F.col("x")).cast("int").alias("y"),
                    (F.col("v") % F.col("x")).cast("int").alias("x"), "class_id", "label")


def _one_delivery(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Results counted per delivery, with those of one delivery left for each case."""
    rest = [c for c in counted.columns if c not in keys and c != "delivery"]
    one = counted.groupBy(*keys).agg(F.min_by(F.struct(*rest), "delivery").alias("r"))
    return one.select(*keys, *(F.col("r")[c].alias(c) for c in rest))


def case_label_census(valid_labelled: DataFrame) -> DataFrame:
    """Per case and occurring label: voxel count and bounding box [z, y, x] min and max.

    Deliveries may repeat: each is counted where it is read, and only the counts are shuffled."""
    v = valid_labelled.select("case_id", "x", "y", F.monotonically_increasing_id().alias("delivery"), "seg")
    v = v.select("case_id", "delivery", "x", "y", F.posexplode("seg").alias("v", "label"))
    xy = F.col("y") * F.col("x")
    v = v.select("case_id", "delivery", "label", F.floor(F.col("v") / xy).cast("int").alias("z"),
                 F.floor((F.col("v") % xy) / F.col("x")).cast("int").alias("yy"),
                 (F.col("v") % F.col("x")).cast("int").alias("xx"))
    g = _one_delivery(v.groupBy("case_id", "delivery", "label").agg(
        F.count("*").alias("voxels"), F.min("z").alias("z0"), F.min("yy").alias("y0"), F.min("xx").alias("x0"),
        F.max("z").alias("z1"), F.max("yy").alias("y1"), F.max("xx").alias("x1")), ["case_id", "label"])
    return g.select("case_id", "label", "voxels", F.array("z0", "y0", "x0").alias("bbox_min"),
                    F.array("z1", "y1", "x1").alias("bbox_max"))


def dataset_class_frequency(valid_labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per dataset and declared label: voxels, cases containing it and its share of voxels.

    Deliveries may repeat: each is counted where it is read, and only the counts are shuffled."""
    v = valid_labelled.select("dataset_id", "case_id", F.monotonically_increasing_id().alias("delivery"), "seg")
    v = v.select("dataset_id", "case_id", "delivery", F.explode("seg").alias("label"))
    per_case = _one_delivery(v.groupBy("dataset_id", "case_id", "delivery", "label").agg(F.count("*").alias("n")),
                             ["dataset_id", "case_id", "label"])
    per_label = per_case.groupBy("dataset_id", "label").agg(F.sum("n").alias("voxels"), F.count("*").alias("cases"))
    declared = catalog.select("dataset_id", F.explode("declared").alias("label"))
    j = declared.join(per_label, ["dataset_id", "label"], "left").fillna(0, ["voxels", "cases"])
    total = F.sum("voxels").over(Window.partitionBy("dataset_id"))
    return j.select("dataset_id", "label", "voxels", "cases", F.try_divide(F.col("voxels"), total).alias("share"))


def case_intensity_profile(valid: DataFrame) -> DataFrame:
    """Per case and channel: mean, population std, min, max over non-NaN values and NaN count.

    Each channel is cut from the image and summed up by array functions where it is read, without a
    voxel explode; deliveries may repeat, and only the results are shuffled."""
    n = F.col("n_voxels").cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.col("channels") - 1), lambda ch: F.slice("image", ch * n + 1, n))
    v = valid.select("case_id", F.posexplode(cut).alias("channel", "vals"))
    v = v.select("case_id", "channel", F.transform(F.filter("vals", lambda p: ~F.isnan(p)), lambda p: p.cast("double")).alias("ok"),
                 F.size(F.filter("vals", lambda p: F.isnan(p))).cast("bigint").alias("nan_values"))
    cnt = F.size("ok")
    mean = F.aggregate("ok", F.lit(0.0), lambda a, p: a + p) / cnt
    v = v.withColumn("mean", F.when(cnt > 0, mean))
    var = F.aggregate("ok", F.lit(0.0), lambda a, p: a + (p - F.col("mean")) * (p - F.col("mean"))) / cnt
    return v.select("case_id", "channel", "mean", F.when(cnt > 0, F.sqrt(var)).alias("std"),
                    F.when(cnt > 0, F.array_min("ok")).alias("min"), F.when(cnt > 0, F.array_max("ok")).alias("max"),
                    "nan_values").dropDuplicates(["case_id", "channel"])


def with_softmax(scored_probs: DataFrame) -> DataFrame:
    """Predictions that kept a probability for each label 0..K and voxel, with K."""
    s = scored_probs.where(F.col("probs").isNotNull()).withColumn("K", F.size(F.filter("declared", lambda l: l != 0)))
    return s.where(F.size("probs") == (F.col("K") + 1) * F.col("n_voxels"))


def segmentation_loss(scored_probs: DataFrame, eps: float = 1e-12) -> DataFrame:
    """Per run: mean cross-entropy of the kept softmax values plus 1 - soft Dice over foreground
    labels, pooled over every used voxel of the run's cases.

    Per case the sums are array folds (no voxel explode); only (run, label) partial sums move."""
    s = with_softmax(scored_probs)
    n = F.col("n_voxels").cast("int")
    idx = F.sequence(F.lit(0), n - 1)
    ce = F.aggregate(idx, F.lit(0.0), lambda a, v: a - F.log(F.greatest(
        F.get("probs", F.get("seg", v) * n + v).cast("double"), F.lit(eps))))
    per_k = F.transform(F.when(F.col("K") > 0, F.sequence(F.lit(1), F.col("K"))).otherwise(F.array().cast("array<int>")), lambda k: F.struct(
        k.alias("k"),
        F.aggregate(F.slice("probs", k * n + 1, n), F.lit(0.0), lambda a, p: a + p.cast("double")).alias("sp"),
        F.aggregate(idx, F.lit(0.0), lambda a, v: a + F.when(F.get("seg", v) == k, F.get("probs", k * n + v).cast("double"))
                    .otherwise(0.0)).alias("spg"),
        F.size(F.filter("seg", lambda g: g == k)).cast("double").alias("sg")))
    rows = s.select("run_id", n.cast("bigint").alias("n"), ce.alias("ce_sum"), F.explode_outer(per_k).alias("c"))
    first = F.col("c").isNull() | (F.col("c.k") == 1)
    per_label = rows.groupBy("run_id", F.col("c.k").alias("k")).agg(
        F.sum(F.when(first, F.col("ce_sum"))).alias("ce_sum"), F.sum(F.when(first, F.col("n"))).alias("n"),
        F.sum("c.sp").alias("sp"), F.sum("c.spg").alias("spg"), F.sum("c.sg").alias("sg"))
    dk = F.when(F.col("sp") + F.col("sg") > 0, F.col("spg") * 2 / (F.col("sp") + F.col("sg")))
    g = per_label.groupBy("run_id").agg((F.sum("ce_sum") / F.sum("n")).alias("ce"), F.avg(dk).alias("soft_dice"),
                                        F.sum("n").alias("voxels"))
    return g.select("run_id", "ce", "soft_dice", (F.col("ce") + 1 - F.col("soft_dice")).alias("loss"), "voxels")
