"""Analysis of uninvoiced statements and invoicing lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.periods import month_index, on_or_before, period_of
from closebook.operators.joins import anti_join, lookup_join, skew_safe_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.reports.contracts import get_reporting_subcontracts
from closebook.sources.extracts import Extracts, Source, open_extracts


def uninvoiced_statements(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return approved statements created on or before the closing day with no matching invoice.

    These liabilities are excluded from the accrual reports, which require an invoice.
    """
    tables = open_extracts(spark, source)
    subcontract_columns = ("company_id", "project_code", "vendor_tax_id")
    approved = (
        rules.get_statement_facts(tables)
        .where(on_or_before("created_at", params.closing_day))
        .join(
            rules.get_statuses_by_label(tables, params.accrual_statuses),
            "status_id",
            "left_semi",
        )
    )
    uninvoiced = anti_join(approved, tables.invoices, "invoice_id")
    age_days = F.datediff(F.lit(params.closing_day), "created_date").alias("age_days")
    return (
        lookup_join(
            uninvoiced,
            get_reporting_subcontracts(tables, params, subcontract_columns),
            "subcontract_id",
            subcontract_columns,
        )
        .select(
            "statement_id",
            *subcontract_columns,
            "created_date",
            age_days,
            "converted_amount"
        )
        .distinct()
    )


def invoice_lag_triangle(spark: SparkSession, source: Source) -> DataFrame:
    """Compute statement counts and cumulative share by creation month and invoice lag in months.

    The lag is negative when the invoice was issued before the creation month.
    """
    cohort_window = Window.partitionBy("created_period")
    statement_total = F.sum("statement_count")
    cumulative_share = statement_total.over(
        cohort_window.orderBy("lag_months")
    ) / statement_total.over(cohort_window)
    return (
        get_invoiced_statements(open_extracts(spark, source))
        .groupBy(
            period_of("created_at").alias("created_period"),
            (month_index("issued_at") - month_index("created_at")).alias("lag_months"),
        )
        .agg(F.count("*").alias("statement_count"))
        .withColumn("cumulative_share", cumulative_share)
    )


def get_invoiced_statements(tables: Extracts) -> DataFrame:
    """Return one row per invoiced statement, with its earliest `created_at` and `issued_at`."""
    first_issue_times = (
        tables.invoices.where(F.col("issued_at").isNotNull())
        .groupBy("invoice_id")
        .agg(F.min("issued_at").alias("issued_at"))
    )
    dated_statements = tables.statements.where(F.col("created_at").isNotNull())
    return (
        skew_safe_join(dated_statements, first_issue_times, "invoice_id")
        .groupBy("statement_id")
        .agg(
            F.min("created_at").alias("created_at"),
            F.min("issued_at").alias("issued_at"),
        )
    )
