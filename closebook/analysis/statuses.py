"""Analysis of statement status transitions and backlogs."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.analysis.accruals import STATEMENT_AMOUNT_COLUMNS
from closebook.functions.money import sum_converted
from closebook.functions.periods import on_or_before, period_of, shift_period
from closebook.operators.joins import lookup_join
from closebook.operators.latest import get_latest_rows
from closebook.operators.ordering import exact_quantiles, with_previous
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.sources.extracts import Source, open_extracts

_DURATION_QUANTILES = {
    "median_seconds": Fraction(1, 2),
    "p90_seconds": Fraction(9, 10),
    "max_seconds": Fraction(1),
}


def status_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact quantiles of time spent in the previous status, per status transition."""
    changes = rules.filter_complete_history(
        open_extracts(spark, source).status_history
    ).distinct()
    transitions = with_previous(
        changes, ["statement_id"], ["changed_at", "status_id"], "before"
    ).select(
        F.col("before.status_id").alias("from_status_id"),
        F.col("status_id").alias("to_status_id"),
        (F.col("changed_at") - F.col("before.changed_at"))
        .cast("bigint")
        .alias("seconds"),
    )
    transition_keys = ["from_status_id", "to_status_id"]
    return exact_quantiles(
        transitions, transition_keys, "seconds", _DURATION_QUANTILES, count="moves"
    )


def status_backlog_by_month(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Reconstruct month-end statement counts per status from the status history.

    `carried_over` counts statements with no status change during the month.
    """
    pre_window_period = F.lit(shift_period(params.period_from, -1))
    changes = (
        rules.filter_complete_history(open_extracts(spark, source).status_history)
        .where(on_or_before("changed_at", params.window_end))
        .withColumn("since", F.greatest(period_of("changed_at"), pre_window_period))
    )
    # Keep one row per statement and month, so long histories don't inflate the window partitions.
    month_end_statuses = get_latest_rows(
        changes, ["statement_id", "since"], "changed_at"
    )
    valid_to = F.lead("since").over(Window.partitionBy("statement_id").orderBy("since"))
    interval_counts = (
        month_end_statuses.withColumn("until", valid_to)
        .groupBy("status_id", "since", "until")
        .count()
    )

    period = F.col("period")
    valid_from = F.col("since")
    return (
        interval_counts.withColumn("period", F.explode(F.lit(params.window)))
        .where(
            (valid_from <= period)
            & (F.col("until").isNull() | (period < F.col("until")))
        )
        .groupBy("period", "status_id")
        .agg(
            F.sum("count").alias("statement_count"),
            F.sum(F.when(valid_from < period, F.col("count")).otherwise(0)).alias(
                "carried_over"
            ),
        )
    )


def contract_statement_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate subcontract status against statement status.

    This reveals pending claims on contracts that are closed or suspended.
    """
    tables = open_extracts(spark, source)
    status_columns = ("contract_status", "statement_status")
    statement_statuses = tables.statuses.withColumnRenamed(
        "status_name", "statement_status"
    )
    statements = lookup_join(
        rules.get_statement_facts(tables),
        statement_statuses,
        "status_id",
        status_columns,
    )
    subcontracts = lookup_join(
        rules.get_subcontract_facts(tables),
        rules.get_contract_statuses(tables),
        "contract_status_id",
        status_columns,
    )
    return (
        lookup_join(statements, subcontracts, "subcontract_id", status_columns)
        .groupingSets(
            [
                (*status_columns, "subcontract_id"),
                (*status_columns, *STATEMENT_AMOUNT_COLUMNS),
            ],
            *status_columns,
            "subcontract_id",
            *STATEMENT_AMOUNT_COLUMNS
        )
        .count()
        .groupBy(*status_columns)
        .agg(
            F.count("subcontract_id").alias("subcontract_count"),
            F.count_distinct("statement_id").alias("statement_count"),
            sum_converted("converted_amount").alias("converted_total"),
        )
    )
