"""Analysis of booked ledger cost by period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.analysis.accruals import STATEMENT_AMOUNT_COLUMNS
from closebook.functions.codes import code, code_in
from closebook.functions.money import sum_converted, subtract_totals, sum_money
from closebook.functions.periods import period_index
from closebook.params import DEFAULTS, CloseParams
from closebook.reports.accruals import build_accrual_rows
from closebook.reports.ledger import PROJECT_KEY
from closebook.sources.extracts import Source, open_extracts


def ledger_period_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Sum booked cost by company, posting period and shift in months from the cost's `period`.

    The two ledger reports join on different period columns, so they disagree on shifted rows. The
    shift is positive for late postings, and null if either period is missing or malformed.
    """
    shift_months = (period_index("posting_period") - period_index("period")).alias(
        "shift_months"
    )
    ledger = open_extracts(spark, source).ledger
    return ledger.groupBy(code("company_id"), "posting_period", shift_months).agg(
        F.count("*").alias("ledger_rows"),
        sum_money("booked_cost").alias("booked_total"),
    )


def project_cost_to_date(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Compute each project's monthly and cumulative booked cost, along with monthly accruals."""
    tables = open_extracts(spark, source)
    postings = tables.ledger.where(
        code_in("company_id", params.companies)
        & F.col("project_code").isNotNull()
        & F.col("posting_period").isin(params.window)
    ).select(
        *map(code, PROJECT_KEY), F.col("posting_period").alias("period"), "booked_cost"
    )
    accruals = build_accrual_rows(
        tables, params, (*PROJECT_KEY, "created_period", *STATEMENT_AMOUNT_COLUMNS)
    )
    accruals = accruals.withColumnRenamed("created_period", "period")

    project_window = Window.partitionBy(*PROJECT_KEY).orderBy("month")
    prev_month_accrued = F.coalesce(
        F.sum("accrued").over(project_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return (
        postings.unionByName(accruals, allowMissingColumns=True)
        .groupBy(*PROJECT_KEY, "period")
        .agg(
            sum_money("booked_cost").alias("booked"),
            sum_converted("converted_amount").alias("accrued"),
        )
        .withColumn("month", period_index("period"))
        .select(
            *PROJECT_KEY,
            "period",
            "booked",
            F.sum("booked").over(project_window).alias("booked_to_date"),
            "accrued",
            subtract_totals(F.col("accrued"), prev_month_accrued).alias(
                "accrued_change"
            ),
        )
    )
