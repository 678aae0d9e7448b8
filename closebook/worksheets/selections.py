"""Worksheets that apply each month-end close filter in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.periods import in_periods, on_or_before
from closebook.operators.joins import lookup_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.sources.extracts import Source, open_extracts


def window_statements(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """List the statements created inside the creation window."""
    statements = open_extracts(spark, source).statements
    return statements.where(
        in_periods("created_at", params.period_from, params.period_to)
    )


def closing_month_statements(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the statements created in the closing month."""
    return window_statements(spark, source, params.closing_month_only())


def statements_by_cutoff(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the statements created on or before the cutoff date, including that entire day."""
    return open_extracts(spark, source).statements.where(
        on_or_before("created_at", params.cutoff)
    )


def statements_with_vat(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the statements whose VAT flag makes them eligible for accrual."""
    return open_extracts(spark, source).statements.where(
        F.col("with_vat") == params.with_vat
    )


def accruing_statements(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the statements in an accrual-eligible status, with the raw status label."""
    tables = open_extracts(spark, source)
    statuses = rules.get_statuses_by_label(tables, params.accrual_statuses)
    eligible_statements = lookup_join(
        tables.statements, statuses, "status_id", ["status_label"]
    )
    return eligible_statements.select(
        "statement_id", "statement_no", "status_id", "status_label"
    )


def other_month_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the statements whose invoice month differs from their creation month."""
    tables = open_extracts(spark, source)
    statements = rules.get_statement_facts(tables)
    invoices = rules.get_invoice_facts(tables)
    return (
        lookup_join(statements, invoices, "invoice_id", ["invoice_period"])
        .where(rules.invoiced_in_another_month())
        .select("statement_id", "invoice_id", "created_period", "invoice_period")
    )


def invoice_postings(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the payables with the invoice-posting document type."""
    return rules.get_posting_documents(open_extracts(spark, source), params)


def accruing_charges(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the allocations whose cost center is neither null nor excluded."""
    return rules.get_accruing_allocations(open_extracts(spark, source), params)


def reporting_company_projects(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the projects of the reporting companies."""
    return rules.get_reporting_projects(open_extracts(spark, source), params)


def unsettled_retentions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the subcontracts with a nonzero converted retention balance, for all companies."""
    return (
        rules.get_subcontract_facts(open_extracts(spark, source))
        .where(rules.retention_balance() != 0)
        .select("subcontract_id", "contract_no", "retained_amount", "returned_amount")
    )


def closing_ledger_rows(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the ledger rows posted in the closing month."""
    return open_extracts(spark, source).ledger.where(
        F.col("posting_period") == params.period
    )
