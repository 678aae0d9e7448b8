"""Approximate quantiles and distinct counts computed from mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.analysis.accruals import STATEMENT_AMOUNT_COLUMNS
from closebook.functions.codes import code
from closebook.operators.joins import lookup_join
from closebook.reports.rules import get_statement_facts
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.scratch import new_scratch_path
from closebook.sources.versioned import VersionedTable

ALL_PERIODS = "all"

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000
# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate statement amount quantiles per month and overall, to set materiality thresholds."""
    estimates = F.percentile_approx(
        F.col("converted_amount").cast("double"),
        list(_QUANTILES.values()),
        _RANK_ACCURACY,
    )
    return (
        get_statement_facts(open_extracts(spark, source))
        .select("created_period", *STATEMENT_AMOUNT_COLUMNS)
        .dropna()
        .distinct()
        .rollup("created_period")
        .agg(F.count("*").alias("entry_count"), estimates.alias("estimates"))
        .select(
            F.coalesce("created_period", F.lit(ALL_PERIODS)).alias("created_period"),
            "entry_count",
            *[
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ],
        )
    )


def approx_cost_center_statements(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate each cost centre's distinct statement count per month, per year and overall.

    Monthly sketches are written to `target`, and all estimates are computed from them alone.
    """
    table = VersionedTable(
        spark, target or new_scratch_path(spark, "cost-center-summaries")
    )
    table.overwrite(build_cost_center_sketches(open_extracts(spark, source)))
    rollup_periods = F.array("period", F.substring("period", 1, 4), F.lit(ALL_PERIODS))
    return _estimate_statement_counts(
        table.read().withColumn("period", F.explode(rollup_periods)),
        "cost_center",
        "period",
    )


def build_cost_center_sketches(tables: Extracts) -> DataFrame:
    """Build a HyperLogLog sketch of statement ids per cost centre and creation month."""
    allocations = tables.line_allocations.select(
        "statement_id", code("cost_center")
    ).dropna()
    dated_statements = get_statement_facts(tables).where(
        F.col("created_at").isNotNull()
    )
    return (
        lookup_join(allocations, dated_statements, "statement_id", ["created_period"])
        .groupBy("cost_center", F.col("created_period").alias("period"))
        .agg(F.hll_sketch_agg("statement_id", _REGISTER_BITS).alias("statements"))
    )


def estimate_statements_between(
    sketches: DataFrame, period_from: str, period_to: str
) -> DataFrame:
    """Estimate each cost centre's distinct statement count over an inclusive range of months."""
    return _estimate_statement_counts(
        sketches.where(F.col("period").between(period_from, period_to)), "cost_center"
    )


def _estimate_statement_counts(sketches: DataFrame, *keys: str) -> DataFrame:
    estimate = F.hll_sketch_estimate(F.hll_union_agg("statements"))
    return sketches.groupBy(*keys).agg(estimate.alias("statement_estimate"))
