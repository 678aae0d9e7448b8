"""File-level validation of a delivered extract, to be run before the close.

Every job rejects a table if any of its files lacks the declared columns. This check also reads
every value, continues after a fault, and saves a list of the files that need to be redelivered.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.sources.bundles import OutputBundle
from closebook.sources.extracts import table_path
from closebook.sources.files import StoredTable
from closebook.sources.schemas import (
    ACCRUAL_TABLES,
    FAULT_KINDS,
    SCHEMAS,
    UNREADABLE,
    SchemaFault,
    SchemaError,
)
from closebook.sources.scratch import new_scratch_path

VALID = "sound"
WHOLE_TABLE_BATCH = "all"
_FAULT_FIELDS = ("verdict", "column_name", "description")
_FAULTS_TYPE = pa.list_(pa.struct(dict.fromkeys(_FAULT_FIELDS, pa.string())))


def check_extract_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tables: Sequence[str] = ACCRUAL_TABLES,
) -> DataFrame:
    """Validate every file of an extract, save the results, and return a summary per batch.

    A batch is a subdirectory of a table: both `201912` and `batch=201912` give the batch name
    "201912". Files in the table root form the batch "all". A batch's `verdict` is the most severe
    fault in its files, with the affected `column_name`. Only a valid ("sound") batch has a
    `row_count`, and a `null_count` across its declared columns.

    Two outputs are published atomically at `target`: `files`, with every file and its counts, and
    `faults`, with one row per file and fault. See `read_saved_faults`.
    """
    bundle = OutputBundle(spark, target or new_scratch_path(spark, "file-check"))
    with ThreadPoolExecutor() as pool:
        results = reduce(
            DataFrame.union,
            pool.map(partial(_validate_table_files, spark, folder), tables),
        )
    files = bundle.write("files", results)
    bundle.write(
        "faults", files.select("table_name", "batch", "path", F.inline("faults"))
    )
    bundle.publish()
    return summarize_batch_verdicts(files)


def read_saved_faults(spark: SparkSession, target: str) -> DataFrame:
    """Read the faults from the latest check at `target`, each with a `path` and `description`."""
    return OutputBundle(spark, target).read("faults")


def summarize_batch_verdicts(files: DataFrame) -> DataFrame:
    """Return one row per table and batch, breaking ties in fault severity by file path."""

    def rank_fault(fault: Column, index: Column) -> Column:
        severity_rank = F.array_position(F.lit(list(FAULT_KINDS)), fault["verdict"])
        return F.struct(severity_rank, F.col("path"), index, fault.alias("fault"))

    is_valid = F.col("gravest").isNull()
    return (
        files.groupBy("table_name", "batch")
        .agg(
            F.min(F.array_min(F.transform("faults", rank_fault)))["fault"].alias(
                "gravest"
            ),
            *(F.sum(name).alias(name) for name in ("row_count", "null_count")),
        )
        .select(
            "table_name",
            "batch",
            F.coalesce("gravest.verdict", F.lit(VALID)).alias("verdict"),
            "gravest.column_name",
            *(
                F.when(is_valid, F.col(name)).alias(name)
                for name in ("row_count", "null_count")
            ),
        )
    )


def _validate_table_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return `faults` and counts per file. A table with no files counts as one unreadable file."""
    (fault,) = _faults_to_dicts([SchemaFault(table, UNREADABLE)])
    unreadable = F.array(
        F.struct([F.lit(fault[f]).cast("string").alias(f) for f in _FAULT_FIELDS])
    )
    path = table_path(folder, table)
    try:
        stored = StoredTable(spark, table, path)
    except SchemaError:
        null_long = F.lit(None).cast("long")
        files = spark.range(1).select(F.lit(path), unreadable, null_long, null_long)
    else:
        # A file with a valid footer can still be corrupt, in which case it yields too few rows.
        is_corrupt = (F.size("faults") == 0) & (
            F.col("row_count") != F.col("promised_rows")
        )
        files = (
            _find_file_faults(stored)
            .join(_count_rows_and_nulls(stored), "path", "left")
            .fillna(0)
            .withColumn(
                "faults", F.when(is_corrupt, unreadable).otherwise(F.col("faults"))
            )
            .select(
                "path", "faults", *map(_count_if_valid, ("row_count", "null_count"))
            )
        )
    subfolders = F.regexp_extract("path", rf".*/{table}\.parquet/(.*)/", 1)
    batch = F.nullif(F.regexp_replace(subfolders, "[^/=]*=", ""), F.lit(""))
    return files.toDF("path", "faults", "row_count", "null_count").select(
        F.lit(table).alias("table_name"),
        F.coalesce(batch, F.lit(WHOLE_TABLE_BATCH)).alias("batch"),
        "*",
    )


def _find_file_faults(stored: StoredTable) -> DataFrame:
    layouts = {
        "layout": [layout.key for layout in stored.layouts],
        "faults": pa.array(
            [_faults_to_dicts(layout.faults) for layout in stored.layouts], _FAULTS_TYPE
        ),
    }
    files = stored.files().join(
        stored.spark.createDataFrame(pa.table(layouts)), "layout"
    )
    return files.select(_normalize_path("path"), "faults")


def _count_rows_and_nulls(stored: StoredTable) -> DataFrame:
    """Return each file's footer row count, and the counts of rows and nulls actually read."""
    reader = stored.reader().option("ignoreCorruptFiles", True)
    df = reader.option("parquet.page.verify-checksum.enabled", True).parquet(
        stored.path
    )
    by_file = df.groupBy(F.col("_metadata.file_path").alias("path"))
    null_count = sum(
        F.count("*") - F.count(name) for name in SCHEMAS[stored.table].names
    )
    actual = by_file.agg(
        F.count("*").alias("row_count"), null_count.alias("null_count")
    )
    expected = by_file.agg(F.count("*").alias("promised_rows"))
    return expected.join(actual, "path", "left").withColumn(
        "path", _normalize_path("path")
    )


def _normalize_path(uri_col: str) -> Column:
    """Normalize and URL-decode a file URI, as Spark reports it escaped and in varying formats."""
    without_empty_host = F.regexp_replace(uri_col, "^([^:/]+):///", "$1:/")
    return F.url_decode(F.replace(without_empty_host, F.lit("+"), F.lit("%2B"))).alias(
        uri_col
    )


def _faults_to_dicts(faults: Sequence[SchemaFault]) -> list[dict]:
    return [
        dict(zip(_FAULT_FIELDS, (fault.kind, fault.column, str(fault))))
        for fault in faults
    ]


def _count_if_valid(count: str) -> Column:
    return F.when(F.size("faults") == 0, F.col(count))
