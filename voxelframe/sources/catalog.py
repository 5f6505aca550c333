"""The dataset catalog, read from the raw JSON files of the preprocessed dataset folders.

A dataset is a folder named ``Dataset`` + three digits + ``_`` + name holding a parsable
``dataset.json`` with the objects ``channel_names`` and ``labels``; every other parsable JSON
file of the folder is a plans file named by its file name. A label entry holds one integer
label (a class) or a list of labels (a region); the entry whose value is 0 is background. Class
ids number the other entries 1, 2, ... in the order they appear in the file text, which is why
keys are listed with ``json_object_keys`` (file order) rather than read from a map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DATASET_FOLDER = r"^Dataset[0-9]{3}_.+$"
PLANS_SCHEMA = "struct<configurations: map<string, struct<patch_size: array<int>>>>"


def strip_ws(c) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes blanks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_json_object(text) -> Column:
    """True if the whole text is one strict JSON object; more text after it, or single quotes, make it invalid."""
    text = F.col(text) if isinstance(text, str) else text
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone.isNotNull()
                      & F.try_variant_get(alone, "$[1]", "variant").isNull(), F.lit(False))


def _files(dataset_files: DataFrame) -> DataFrame:
    folder = F.regexp_extract("path", r"([^/]+)/[^/]+$", 1)
    return dataset_files.select(
        "path", "content", folder.alias("folder"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file"),
        folder.rlike(DATASET_FOLDER).alias("is_dataset_folder"),
        is_json_object("content").alias("parsable"))


def _label_entries(labels_json: Column) -> Column:
    keys = F.json_object_keys(labels_json)
    values = F.from_json(labels_json, "map<string,string>")

    def entry(k):
        raw = strip_ws(values[k])
        is_list = raw.startswith("[")
        labels = F.when(is_list, F.from_json(raw, "array<int>")).otherwise(F.array(raw.try_cast("int")))
        return F.struct(k.alias("name"), is_list.alias("is_list"), labels.alias("labels"))

    return F.transform(keys, entry)


def quarantined_files(dataset_files: DataFrame) -> DataFrame:
    """Files the catalog leaves out, with the reason: unparsable JSON, a dataset.json without the
    two objects, or a folder not named like a dataset."""
    f = _files(dataset_files)
    ds_ok = (F.json_object_keys(F.get_json_object("content", "$.channel_names")).isNotNull()
             & F.json_object_keys(F.get_json_object("content", "$.labels")).isNotNull())
    reason = (F.when(~F.col("parsable"), F.lit("unparsable_json"))
              .when(~F.col("is_dataset_folder"), F.lit("not_a_dataset_folder"))
              .when((F.col("file") == "dataset.json") & ~ds_ok, F.lit("missing_channel_names_or_labels")))
    return f.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def datasets(dataset_files: DataFrame) -> DataFrame:
    """One row per catalog dataset: id, folder name, channel count and label entries.

    ``entries`` keeps every labels entry in file order; ``classes`` the foreground ones with
    their class_id; ``declared`` every integer label (background included)."""
    f = _files(dataset_files).where(
        F.col("is_dataset_folder") & F.col("parsable") & (F.col("file") == "dataset.json"))
    ch = F.json_object_keys(F.get_json_object("content", "$.channel_names"))
    lj = F.get_json_object("content", "$.labels")
    d = f.select(
        F.regexp_extract("folder", r"^Dataset([0-9]{3})_", 1).cast("int").alias("dataset_id"),
        F.col("folder").alias("dataset_name"), F.size(ch).alias("n_channels"),
        F.when(ch.isNotNull() & F.json_object_keys(lj).isNotNull(), _label_entries(lj)).alias("entries"))
    d = d.where(F.col("entries").isNotNull())
    fg = F.filter("entries", lambda e: e["is_list"] | (F.get(e["labels"], 0) != 0))
    return d.select(
        "dataset_id", "dataset_name", "n_channels", "entries",
        F.transform(fg, lambda e, i: F.struct((i + 1).alias("class_id"), e["name"].alias("name"),
                                              e["labels"].alias("labels"))).alias("classes"),
        F.array_distinct(F.flatten(F.transform("entries", lambda e: e["labels"]))).alias("declared"),
        F.size(fg).alias("n_classes"),
        F.exists("entries", lambda e: e["is_list"]).alias("has_regions"))


def datasets_by_id(dataset_files: DataFrame) -> DataFrame:
    """Catalog datasets keyed by id (the first folder name wins if two folders share an id)."""
    d = datasets(dataset_files)
    return d.groupBy("dataset_id").agg(F.min_by(F.struct(*[c for c in d.columns if c != "dataset_id"]),
                                                 "dataset_name").alias("d")).select("dataset_id", "d.*")


def plans_configurations(dataset_files: DataFrame) -> DataFrame:
    """One row per (dataset folder, plans file, configuration) with its patch size."""
    f = _files(dataset_files).where(
        F.col("is_dataset_folder") & F.col("parsable") & (F.col("file") != "dataset.json"))
    cfg = F.from_json("content", PLANS_SCHEMA)["configurations"]
    p = f.select(F.col("folder").alias("dataset_name"),
                 F.regexp_replace("file", r"\.json$", "").alias("plans_name"),
                 F.explode(cfg).alias("configuration", "c"))
    return p.select("dataset_name", "plans_name", "configuration", F.col("c.patch_size").alias("patch_size"))


def build_dataset_catalog(dataset_files: DataFrame) -> DataFrame:
    """One validated row per (dataset, plans, configuration)."""
    d = datasets(dataset_files)
    p = plans_configurations(dataset_files)
    j = d.join(p, "dataset_name")
    return j.select("dataset_id", "dataset_name", "plans_name", "configuration", "patch_size",
                    "n_channels", "n_classes", "has_regions")


def dataset_class_table(dataset_files: DataFrame) -> DataFrame:
    """Each dataset's foreground classes or regions with the labels each contains."""
    d = datasets(dataset_files).select("dataset_id", F.explode("classes").alias("c"))
    return d.select("dataset_id", F.col("c.class_id").cast("int").alias("class_id"), F.col("c.name").alias("name"),
                    F.explode("c.labels").alias("label"))


def class_sets(dataset_files: DataFrame) -> DataFrame:
    """Per dataset and class id, the array of labels the class contains."""
    d = datasets_by_id(dataset_files).select("dataset_id", F.explode("classes").alias("c"))
    return d.select("dataset_id", F.col("c.class_id").cast("int").alias("class_id"), F.col("c.labels").alias("labels"))


def resolve_dataset_refs(runs: DataFrame, dataset_files: DataFrame) -> DataFrame:
    """Resolve each run's typed dataset reference: a value starting with ``Dataset`` must equal a
    catalog folder name; any other value, stripped, must be a decimal integer dataset id."""
    cat = datasets_by_id(dataset_files).select("dataset_id", "dataset_name")
    names = datasets(dataset_files).select("dataset_id", "dataset_name")
    by_name = F.col("dataset_ref").startswith("Dataset")
    t = strip_ws("dataset_ref")
    ref_id = F.when(~by_name & t.rlike(r"^[0-9]+$"), t.try_cast("int"))
    r = runs.select("run_id", "dataset_ref", F.when(by_name, F.col("dataset_ref")).alias("_name"), ref_id.alias("_id"))
    r = r.join(names.select(F.col("dataset_name").alias("_name"), F.col("dataset_id").alias("_nid")), "_name", "left")
    r = r.join(cat.select(F.col("dataset_id").alias("_id"), F.col("dataset_name").alias("_iname")), "_id", "left")
    did = F.coalesce("_nid", "_id").alias("dataset_id")
    valid = F.col("_nid").isNotNull() | F.col("_iname").isNotNull()
    return r.select("run_id", "dataset_ref", F.when(valid, did).alias("dataset_id"),
                    F.when(F.col("_nid").isNotNull(), F.col("_name")).otherwise(F.col("_iname")).alias("dataset_name"),
                    valid.alias("valid"))


def valid_fold(fold) -> Column:
    """The stripped fold when it is ``all`` or an integer 0..4, else NULL."""
    t = strip_ws(fold)
    ok = (t == "all") | (t.rlike(r"^[0-9]+$") & t.try_cast("int").between(0, 4))
    return F.when(ok, t)


def validate_launch_requests(runs: DataFrame, dataset_files: DataFrame, all_runs: bool = False) -> DataFrame:
    """Problems of each launch request, found before any work starts, as codes in a fixed order.

    With ``all_runs`` every run gets a row (empty problems when it is fine), along with its
    resolved dataset, stripped fold and patch size."""
    res = resolve_dataset_refs(runs, dataset_files).select("run_id", "dataset_id", "dataset_name", "valid")
    cfg = plans_configurations(dataset_files).withColumnRenamed("plans_name", "plans")
    cont = F.coalesce(F.col("continue_training"), F.lit(False))
    val = F.coalesce(F.col("validation_only"), F.lit(False))
    # a configuration exists when the left join found its plans entry
    found = cfg.select("dataset_name", "plans", "configuration", "patch_size", F.lit(True).alias("_found"))
    r = runs.join(res, "run_id").join(found, ["dataset_name", "plans", "configuration"], "left")
    codes = F.filter(F.array(
        F.when(~F.col("valid"), F.lit("bad_dataset")),
        F.when(valid_fold("fold").isNull(), F.lit("bad_fold")),
        F.when(F.col("valid") & F.col("_found").isNull(), F.lit("bad_configuration")),
        F.when(cont & F.col("pretrained_tag").isNotNull(), F.lit("continue_with_pretrained")),
        F.when(cont & val, F.lit("continue_with_validate"))), lambda c: c.isNotNull())
    out = r.select("run_id", codes.alias("problems"), "dataset_id", valid_fold("fold").alias("fold"), "patch_size")
    return out if all_runs else out.where(F.size("problems") > 0).select("run_id", "problems")
