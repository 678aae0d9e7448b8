"""Accrual aggregations that avoid double counting.

Each statement is counted once, regardless of how many cost centres it charges. A statement stored
with two different amounts contributes both, unless a function documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.money import (
    sum_converted,
    subtract_totals,
    round_to_whole_units,
)
from closebook.operators.apportion import apportion
from closebook.operators.ordering import with_running_total
from closebook.params import DEFAULTS, CloseParams
from closebook.reports.accruals import build_accrual_rows
from closebook.reports.ledger import PROJECT_KEY
from closebook.reports.rules import aggregate_allocations
from closebook.sources.extracts import Source, open_extracts
from closebook.sources.scratch import materialize

STATEMENT_AMOUNT_COLUMNS = ("statement_id", "converted_amount")


def accrual_totals(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Sum accruals per project and month, with the report totals for comparison.

    `accrued` is the deduplicated total. `per_center_sum` counts a statement once per cost centre,
    like the detail report. `merged_sum` also deduplicates equal amounts, like the ledger report.
    """
    group_keys = (*PROJECT_KEY, "created_period")
    columns = (*group_keys, *STATEMENT_AMOUNT_COLUMNS, "cost_center")
    accruals = build_accrual_rows(open_extracts(spark, source), params, columns)
    amount = F.col("converted_amount")
    is_statement = F.col("statement_id").isNotNull()
    return (
        accruals.groupingSets(
            [
                (*group_keys, *STATEMENT_AMOUNT_COLUMNS),
                (*group_keys, "cost_center", "converted_amount"),
            ],
            *columns,
        )
        .agg(F.sum(amount).alias("repeated_amount"))
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("statement_id").alias("statement_count"),
            sum_converted(F.when(is_statement, amount)).alias("accrued"),
            sum_converted(F.when(is_statement, F.col("repeated_amount"))).alias(
                "per_center_sum"
            ),
            sum_converted(F.when(~is_statement, amount)).alias("merged_sum"),
        )
    )


def accrual_subtotals(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Roll up the closing month's accruals by cost centre, project, company and grand total.

    A statement is counted in full under each of its cost centres but only once at higher levels,
    so cost centre rows may not sum to the project subtotal. The grand total row is returned even
    when there are no accruals.
    """
    levels = (*PROJECT_KEY, "cost_center")
    accruals = build_accrual_rows(
        open_extracts(spark, source),
        params.closing_month_only(),
        (*levels, *STATEMENT_AMOUNT_COLUMNS),
    )
    statements_by_level = accruals.groupingSets(
        [
            (*levels[:depth], *STATEMENT_AMOUNT_COLUMNS)
            for depth in range(len(levels) + 1)
        ],
        *levels,
        *STATEMENT_AMOUNT_COLUMNS,
    ).count()
    level_name = (
        F.when(F.col("cost_center").isNotNull(), "cost_center")
        .when(F.col("project_code").isNotNull(), "project")
        .when(F.col("company_id").isNotNull(), "company")
        .otherwise("total")
    )
    total_placeholder = spark.range(1, numPartitions=1)
    return (
        statements_by_level.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(level_name.alias("group_level"), *levels)
        .agg(
            F.count_distinct("statement_id").alias("statement_count"),
            sum_converted("converted_amount").alias("accrued"),
        )
    )


def accrual_rollforward(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Roll forward each project's accrual balance for every month in the reporting window.

    A statement is added in its creation month and released in its later invoice month, so every
    row satisfies opening + added - released = closing.
    """
    group_keys = (*PROJECT_KEY, "created_period", "invoice_period")
    created = F.col("created_period")
    invoiced = F.col("invoice_period")
    period = F.col("period")
    amount = F.col("converted_amount")
    metric_conditions = {
        "opening": (created < period) & (invoiced >= period),
        "added": created == period,
        "released": invoiced == period,
        "closing": (created <= period) & (invoiced > period),
    }
    return (
        build_accrual_rows(
            open_extracts(spark, source),
            params,
            (*group_keys, *STATEMENT_AMOUNT_COLUMNS),
        )
        .where(amount.isNotNull() & (invoiced > created))
        .groupBy(*group_keys)
        .agg(F.sum(amount).alias("converted_amount"))
        .withColumn("period", F.explode(F.lit(params.window)))
        .groupBy(*PROJECT_KEY, "period")
        .agg(
            *[
                sum_converted(F.when(condition, amount)).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )


def accrual_cost_center_split(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Allocate each accrued statement to its cost centres in whole units that sum to its total."""
    tables = open_extracts(spark, source)
    accruals = build_accrual_rows(
        tables, params, (*STATEMENT_AMOUNT_COLUMNS, "cost_center")
    )
    return allocate_to_cost_centers(accruals, tables.line_allocations)


def allocate_to_cost_centers(accruals: DataFrame, allocations: DataFrame) -> DataFrame:
    """Apportion each statement across its cost centres in `accruals`, weighted by `allocations`.

    Uses each statement's maximum amount. Cost centres without a positive weight are excluded.
    """
    join_keys = ("statement_id", "cost_center")
    totals = (
        accruals.where(F.col("converted_amount").isNotNull())
        .groupBy(*join_keys)
        .agg(round_to_whole_units(F.max("converted_amount")).alias("statement_total"))
    )
    weights = (
        aggregate_allocations(allocations, join_keys)
        .select(*join_keys, F.col("allocated_total").alias("weight"))
        .where(F.col("weight") > 0)
    )
    return apportion(
        totals.join(weights, list(join_keys)),
        keys=["statement_id"],
        part="cost_center",
        total="statement_total",
        weight="weight",
        share="center_share",
    )


def accrual_audit_sample(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    first_point: int = 25_000_000,
    interval: int = 100_000_000,
) -> DataFrame:
    """Draw a systematic monetary-unit sample of accrued statements for audit.

    Computes a running total of each statement's maximum positive amount, ordered by statement id.
    A statement is selected if its cumulative range contains a sampling point
    `first_point + k * interval` for some integer k >= 0.
    """
    if not 0 < first_point <= interval:
        raise ValueError(
            f"first_point must be above 0 and at most {interval}; got {first_point}"
        )
    population = (
        build_accrual_rows(
            open_extracts(spark, source), params, STATEMENT_AMOUNT_COLUMNS
        )
        .where(F.col("converted_amount") > 0)
        .groupBy("statement_id")
        .agg(F.max("converted_amount").alias("converted_amount"))
    )
    running_totals = with_running_total(
        materialize(population, "audit-population"),
        [],
        ["statement_id"],
        "converted_amount",
    )
    range_end = F.col("running_total")
    points_up_to_end, points_up_to_start = (
        F.call_function(
            "div", F.floor(bound) + (interval - first_point), F.lit(interval)
        )
        for bound in (range_end, subtract_totals(range_end, F.col("converted_amount")))
    )
    hits = (points_up_to_end - points_up_to_start).alias("hits")
    return running_totals.select(
        *STATEMENT_AMOUNT_COLUMNS, "running_total", hits
    ).where(F.col("hits") > 0)
