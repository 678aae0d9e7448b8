"""Resumable backfill of the accrual detail for every month in the creation window."""

from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.money import sum_converted
from closebook.params import DEFAULTS, CloseParams
from closebook.reports.accruals import DETAIL_COLUMNS, build_accrual_rows
from closebook.sources.extracts import Source, open_extracts
from closebook.sources.scratch import new_scratch_path
from closebook.sources.versioned import VersionedTable


def backfill_accrual_detail(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
    months_per_step: int = 12,
) -> DataFrame:
    """Write the accrual detail for pending months, and return totals for all months in the window.

    Each step computes several months in one pass over the source, and commits them together with a
    checkpoint of completed months. A rerun skips completed months and overwrites any existing
    partitions of the others. Resuming fails if the backfill was started with other accrual rules.
    """
    tables = open_extracts(spark, source)
    target = target or new_scratch_path(spark, "accrual-backfill")
    table = VersionedTable(spark, target, partition_by="created_period")
    table.require_note("rules", params.accrual_rules)

    completed = table.notes.get("finished_months", [])
    for months in batched(
        [m for m in params.window if m not in completed], months_per_step
    ):
        step_params = replace(params, period_from=months[0], period_to=months[-1])
        detail = build_accrual_rows(tables, step_params, DETAIL_COLUMNS)
        completed = sorted([*completed, *months])
        table.replace_partitions(
            detail.where(F.col("created_period").isin(*months)),
            months,
            notes={"finished_months": completed, "rules": params.accrual_rules},
        )
    return _compute_monthly_totals(table.read(params.window), params.window)


def _compute_monthly_totals(detail: DataFrame, months: list[str]) -> DataFrame:
    month_spine = detail.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(months)).alias("created_period")
    )
    return (
        detail.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("created_period")
        .agg(
            F.count("project_code").alias("row_count"),
            F.count_distinct("project_code").alias("project_count"),
            sum_converted("converted_amount").alias("amount_total"),
        )
    )
