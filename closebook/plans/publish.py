"""Publish individual reports for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from closebook.params import DEFAULTS, CloseParams
from closebook.reports import accrual_detail, open_retentions
from closebook.sources.extracts import Source, open_extracts
from closebook.sources.schemas import ACCRUAL_TABLES
from closebook.sources.scratch import new_scratch_path
from closebook.sources.text import export_csv, read_export
from closebook.sources.versioned import VersionedTable


def publish_accrual_detail(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write and return the closing month's accrual detail, overwriting only that partition.

    Raises SchemaError if any input file fails validation, leaving the stored partition unchanged.
    """
    tables = open_extracts(spark, source)
    tables.check(*ACCRUAL_TABLES)
    detail = accrual_detail(spark, tables, params)
    target = target or new_scratch_path(spark, "accrual-detail")
    table = VersionedTable(spark, target, partition_by="created_period", gather=False)
    table.replace_partitions(detail, [params.period])
    return table.read([params.period])


def publish_open_retentions(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the entire open retentions table, partitioned by month, and return it."""
    target = target or new_scratch_path(spark, "open-retentions")
    table = VersionedTable(spark, target, partition_by="period")
    table.overwrite(open_retentions(spark, source, params))
    return table.read()


def retention_report_export(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Export open retentions as CSV, partitioned by company and month, and read the export back."""
    target = target or new_scratch_path(spark, "retention-export")
    export_csv(open_retentions(spark, source, params), target, ["company_id", "period"])
    return read_export(spark, target)
