"""Prediction of the lag between a statement and its invoice.

Invoice lag varies by vendor and is roughly log-normal for each one. The model therefore stores
each vendor's mean log lag, shrunk towards the global mean for vendors with few invoices. The rare
invoices issued before their statement are modelled separately, pooled across all vendors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.analysis.invoicing import get_invoiced_statements
from closebook.functions.periods import (
    first_day,
    month_index,
    on_or_after,
    on_or_before,
    shift_period,
)
from closebook.operators.joins import lookup_join, skew_safe_join
from closebook.params import DEFAULTS, CloseParams
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.scratch import materialize

SCORED_MONTHS = 3

# Weight of the global mean in each vendor's estimate, as a pseudo-count of invoices.
_PRIOR_INVOICES = 1
# With this slope, the logistic function approximates the normal CDF to within 0.01.
_NORMAL_SLOPE = 1.702
_MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class InvoiceLagModel:
    """A fitted invoice lag model. Log lag is defined as `log1p(lag_days)`.

    Attributes:
        vendors: Per `vendor`, the count (`waits`) and sum (`log_sum`) of its log lags.
        mean: The mean log lag across all vendors.
        variance: The pooled within-vendor variance of log lags.
        early_share: The fraction of invoices issued before their statement.
        early_days: The mean number of days by which those invoices precede their statement.
    """

    vendors: DataFrame
    mean: float
    variance: float
    early_share: float
    early_days: float

    @classmethod
    def fit(cls, examples: DataFrame) -> "InvoiceLagModel":
        """Fit the model on statements with `lag_days` and a nullable `vendor`."""
        lag = F.col("lag_days")
        # Decimal sums don't depend on row order, which keeps the fit deterministic.
        log_lag = F.when(lag >= 0, F.log1p(lag)).cast("decimal(8,6)")
        vendor_stats = examples.groupBy("vendor").agg(
            F.count(log_lag).alias("waits"),
            F.sum(log_lag).alias("log_sum"),
            F.sum(log_lag * log_lag).alias("square_sum"),
            F.count_if(lag < 0).alias("early"),
            F.sum(F.when(lag < 0, -lag)).alias("days_early"),
        )
        lag_count = F.sum("waits")
        early_count = F.sum("early")
        sum_sq_dev = F.col("square_sum") - F.col("log_sum") * F.try_divide(
            "log_sum", "waits"
        )
        mean, variance, early_share, early_days = vendor_stats.agg(
            F.try_divide(F.sum("log_sum"), lag_count),
            F.try_divide(F.sum(sum_sq_dev), lag_count - F.count("log_sum")),
            F.try_divide(early_count, early_count + lag_count),
            F.try_divide(F.sum("days_early"), early_count),
        ).first()
        return cls(
            vendors=vendor_stats.select(
                "vendor", "waits", F.col("log_sum").cast("double")
            ),
            mean=float(mean or 0),
            variance=max(float(variance or 0), _MIN_VARIANCE),
            early_share=early_share or 0.0,
            early_days=early_days or 1.0,
        )

    def predict(self, statements: DataFrame) -> DataFrame:
        """Score statements using only `vendor` and `created_at`.

        Adds `predicted_days`, the median lag, and the `probability` that the invoice is issued
        in a different month.
        """
        effective_n = F.coalesce("waits", F.lit(0)) + _PRIOR_INVOICES
        mu = (
            F.coalesce("log_sum", F.lit(0.0)) + self.mean * _PRIOR_INVOICES
        ) / effective_n
        sigma = F.sqrt(self.variance * (1 + 1 / effective_n))
        log_days_to_month_end = F.log1p(
            F.datediff(F.last_day("created_at"), "created_at") + 0.5
        )
        p_after_month = 1 / (
            1 + F.exp(_NORMAL_SLOPE * (log_days_to_month_end - mu) / sigma)
        )
        p_before_month = F.exp((1 - F.dayofmonth("created_at")) / self.early_days)
        probability = (
            self.early_share * p_before_month + (1 - self.early_share) * p_after_month
        )
        return skew_safe_join(statements, self.vendors, "vendor", "left").select(
            *statements.columns,
            F.expm1(mu).alias("predicted_days"),
            probability.alias("probability"),
        )


def late_invoice_risk(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Predict, as of statement creation, whether the invoice will be issued in a different month.

    Scores invoiced statements from the quarter up to the close and includes the actual outcome.
    """
    other_month = (month_index("issued_at") != month_index("created_at")).alias(
        "other_month"
    )
    scored = _backtest(open_extracts(spark, source), params)
    return scored.select("statement_id", other_month, "probability")


def invoice_lag_estimate(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Predict the number of days between a statement and its invoice.

    Scores invoiced statements from the quarter up to the close and includes the actual lag.
    """
    scored = _backtest(open_extracts(spark, source), params)
    return scored.select("statement_id", "lag_days", "predicted_days")


def build_lag_examples(tables: Extracts) -> DataFrame:
    """Return one row per invoiced statement, with both timestamps, `lag_days` and `vendor`."""
    return (
        get_invoiced_statements(tables)
        .withColumn("lag_days", F.datediff("issued_at", "created_at"))
        .join(get_statement_vendors(tables), "statement_id", "left")
    )


def get_statement_vendors(tables: Extracts) -> DataFrame:
    """Return one `vendor` per statement: its minimum tax id after stripping dots and spaces."""
    vendors = tables.subcontracts.select(
        "subcontract_id", F.translate("vendor_tax_id", ". ", "").alias("vendor")
    )
    return (
        lookup_join(tables.statements, vendors, "subcontract_id", ["vendor"])
        .groupBy("statement_id")
        .agg(F.min("vendor").alias("vendor"))
    )


def _backtest(tables: Extracts, params: CloseParams) -> DataFrame:
    examples = build_lag_examples(tables).where(
        on_or_before("created_at", params.closing_day)
    )
    examples = materialize(examples, "invoice-lag-cases")
    is_test = on_or_after(
        "created_at", first_day(shift_period(params.period, 1 - SCORED_MONTHS))
    )
    return InvoiceLagModel.fit(examples.where(~is_test)).predict(
        examples.where(is_test)
    )
