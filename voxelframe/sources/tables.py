"""Declared schemas of the raw tables and their readers.

Every table is read with its declared schema, so a file with a drifted type fails at the scan
instead of silently changing a result. Times are TIMESTAMP_NTZ (no time zone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dataset_files": _schema(("path", _S), ("content", _S), ("modified_at", _TS)),
    "cases": _schema(
        ("case_id", _L), ("dataset_id", _I), ("case_name", _S), ("shape", T.ArrayType(_I)),
        ("image", T.ArrayType(T.FloatType())), ("seg", T.ArrayType(_I)), ("ingested_at", _TS)),
    "runs": _schema(
        ("run_id", _L), ("dataset_ref", _S), ("configuration", _S), ("plans", _S), ("fold", _S),
        ("num_epochs", _I), ("save_every", _I), ("world_size", _I), ("continue_training", _B),
        ("validation_only", _B), ("val_best", _B), ("pretrained_tag", _S),
        ("disable_checkpointing", _B), ("requested_at", _TS)),
    "step_log": _schema(
        ("run_id", _L), ("epoch", _I), ("rank", _I), ("step", _L), ("phase", _S), ("loss", _D),
        ("ts", _TS)),
    "val_steps": _schema(
        ("run_id", _L), ("epoch", _I), ("rank", _I), ("step", _L), ("loss", _D),
        ("tp_hard", T.ArrayType(_L)), ("fp_hard", T.ArrayType(_L)), ("fn_hard", T.ArrayType(_L)),
        ("emitted_at", _TS)),
    "epoch_metrics": _schema(
        ("run_id", _L), ("epoch", _I), ("metric", _S), ("class_id", _I), ("value", _D),
        ("logged_at", _TS)),
    "checkpoint_log": _schema(
        ("run_id", _L), ("epoch", _I), ("tag", _S), ("saved_at", _TS), ("size_bytes", _L)),
    "checkpoint_loads": _schema(("run_id", _L), ("tag", _S), ("epoch", _I), ("loaded_at", _TS)),
    "model_state": _schema(
        ("run_id", _L), ("epoch", _I), ("tag", _S), ("param_id", _I), ("weight", _D), ("m", _D),
        ("v", _D), ("step", _L), ("best_ema", _D)),
    "predictions": _schema(
        ("run_id", _L), ("case_id", _L), ("pred", T.ArrayType(_I)),
        ("probs", T.ArrayType(T.FloatType())), ("written_at", _TS)),
}


#: Tables whose rows hold whole volumes.
VOLUME_TABLES = {"cases", "predictions"}
#: Volumes that a task decodes from Parquet at once.
VOLUMES_AT_ONCE = 32


def few_rows_at_once(spark: SparkSession) -> None:
    """Let the session's Parquet reader decode at most ``VOLUMES_AT_ONCE`` rows at a time.

    Spark's default of 4,096 rows suits plain columns; with a volume in each row such a batch fills an executor."""
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(setting)) > VOLUMES_AT_ONCE:
        spark.conf.set(setting, VOLUMES_AT_ONCE)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    if name in VOLUME_TABLES:
        few_rows_at_once(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of table ``name`` in ``folder`` as a stream.

    If ``<name>.parquet`` is a folder, its part files are picked up as they land; else the files named
    ``<name>.parquet`` or ``<name>-*.parquet``.
    """
    if name in VOLUME_TABLES:
        few_rows_at_once(spark)
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(table) and files.getFileStatus(table).isDirectory():
        return r.parquet(table_path(folder, name))
    return r.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)
