"""Next-month cost forecast per project.

Costs rise and fall over a project's lifecycle, and individual months can be noisy or incomplete.
The forecast is therefore a smoothed recent level multiplied by the median month-over-month growth
of projects at a similar stage. A stage is defined by project age, trend and coverage (the latest
month's ledger row count relative to recent months). Coverage lets the model learn whether a sparse
month usually indicates a data gap or the end of the project.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.codes import code
from closebook.functions.money import sum_money
from closebook.functions.periods import is_period, period_index, shift_period
from closebook.params import DEFAULTS, CloseParams
from closebook.sources.extracts import Source, open_extracts

# Moving average weights for a project's level: the latest month, then the two before it.
_MONTH_WEIGHTS = (1.0, 0.5, 0.25)
# Bucket boundaries for project age in months, and for trend (level / mean cost to date).
_AGE_LIMITS = (1, 2, 3, 5, 8, 12)
_TREND_LIMITS = (0.6, 0.8, 1.0, 1.2)
# Bucket boundaries for coverage (ledger row count / maximum count in the moving average window).
_COVERAGE_LIMITS = (0.5,)
# Pseudo-count of zero-growth months added to each stage, to stabilise estimates for rare stages.
_FLAT_MONTHS = 10
_STAGE_COLUMNS = ["age_band", "trend_band", "coverage_band"]


def project_cost_forecast(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Forecast next month's booked cost for each project that has cost in the closing month.

    Trains only on months up to the close. `actual_cost` is included for comparison.
    """
    period = F.col("posting_period")
    monthly_costs = _with_stage(
        open_extracts(spark, source)
        .ledger.where(F.col("project_code").isNotNull() & is_period("posting_period"))
        .where(period <= shift_period(params.period, 1))
        .groupBy(code("project_code"), "posting_period")
        .agg(sum_money("booked_cost").alias("cost"), F.count("*").alias("rows"))
    )
    median_growth = F.percentile_approx(
        F.col("next_cost").cast("double") / F.col("level"), 0.5
    )
    smoothed_growth = (median_growth * F.count("*") + _FLAT_MONTHS) / (
        F.count("*") + _FLAT_MONTHS
    )
    growth_by_stage = (
        monthly_costs.where((period < params.period) & (F.col("level") > 0))
        .groupBy(_STAGE_COLUMNS)
        .agg(smoothed_growth.alias("growth"))
    )
    # Safe to broadcast: the bucket boundaries allow at most 70 stages.
    return (
        monthly_costs.where(period == params.period)
        .join(F.broadcast(growth_by_stage), _STAGE_COLUMNS, "left")
        .select(
            "project_code",
            F.col("cost").alias("last_cost"),
            F.col("next_cost").alias("actual_cost"),
            (F.col("level") * F.coalesce("growth", F.lit(1.0))).alias("forecast_cost"),
        )
    )


def _with_stage(monthly_costs: DataFrame) -> DataFrame:
    """Add the `next_cost` target, plus the level and stage buckets computed without lookahead."""
    window = Window.partitionBy("project_code").orderBy("month")

    def lag_months(col_name: str, lag: int) -> Column:
        return F.coalesce(
            F.sum(col_name).over(window.rangeBetween(-lag, -lag)), F.lit(0)
        )

    row_counts = [lag_months("rows", lag) for lag in range(len(_MONTH_WEIGHTS))]
    costs = [
        lag_months("cost", lag).cast("double") * w
        for lag, w in enumerate(_MONTH_WEIGHTS)
    ]
    # The level is a weighted mean over only the months present in the ledger.
    weights = [
        F.sign(count) * weight for count, weight in zip(row_counts, _MONTH_WEIGHTS)
    ]
    features_df = monthly_costs.withColumn(
        "month", period_index("posting_period")
    ).withColumns(
        {
            "next_cost": lag_months("cost", -1),
            "level": sum(costs) / sum(weights),
            "age": F.col("month") - F.min("month").over(window),
            "mean_cost": F.avg(F.col("cost").cast("double")).over(window),
            "coverage": F.col("rows") / F.greatest(*row_counts),
        }
    )
    trend = F.coalesce(F.try_divide("level", "mean_cost"), F.lit(1.0))
    return features_df.withColumns(
        {
            "age_band": _bucketize(F.col("age"), _AGE_LIMITS),
            "trend_band": _bucketize(trend, _TREND_LIMITS),
            "coverage_band": _bucketize(F.col("coverage"), _COVERAGE_LIMITS),
        }
    )


def _bucketize(value: Column, boundaries: tuple[float, ...]) -> Column:
    return sum((value >= boundary).cast("int") for boundary in boundaries)
