"""Worksheets that show the result of each join between the source tables.

Duplicate rows in the driving table are preserved. The tables joined to it are deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.codes import code, payable_folio
from closebook.operators.joins import (
    lookup_join,
    semi_join,
    skew_safe_join,
    skew_safe_left_join,
)
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.reports.rules import LINE_KEY, LOGGED_STATUS_KEY
from closebook.sources.extracts import Source, open_extracts


def statement_parties(spark: SparkSession, source: Source) -> DataFrame:
    """Join statements to their status, subcontract, buyer and unit, dropping unmatched rows."""
    tables = open_extracts(spark, source)
    lookup_columns = ("status_label", "contract_no", "legal_name", "project_code")
    subcontracts = rules.get_subcontract_facts(tables)
    subcontracts = lookup_join(
        subcontracts, rules.get_buyers(tables), "buyer_tax_id", lookup_columns
    )
    subcontracts = lookup_join(
        subcontracts, rules.get_buying_units(tables), "org_id", lookup_columns
    )
    statements = lookup_join(
        tables.statements, tables.statuses, "status_id", lookup_columns
    )
    return lookup_join(
        statements, subcontracts, "subcontract_id", lookup_columns
    ).select("statement_id", *lookup_columns)


def logged_status_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every logged timestamp at which a statement entered its current status."""
    tables = open_extracts(spark, source)
    statements = tables.statements.select(*LOGGED_STATUS_KEY)
    return lookup_join(
        statements, tables.status_history, LOGGED_STATUS_KEY, ["changed_at"]
    )


def statement_and_contract_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the status of each statement and its subcontract in the shared statuses table."""
    tables = open_extracts(spark, source)
    lookup_columns = ("status_label", "contract_status")
    subcontracts = rules.get_subcontract_facts(tables)
    statuses = rules.get_contract_statuses(tables)
    subcontracts = lookup_join(
        subcontracts, statuses, "contract_status_id", lookup_columns
    )
    statements = lookup_join(
        tables.statements, tables.statuses, "status_id", lookup_columns
    )
    statements = lookup_join(statements, subcontracts, "subcontract_id", lookup_columns)
    return statements.select("statement_id", "subcontract_id", *lookup_columns)


def invoices_with_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Join invoices to the statements they bill, keeping unmatched invoices."""
    tables = open_extracts(spark, source)
    statements = tables.statements.select(
        "invoice_id", "statement_id", "statement_no"
    ).distinct()
    invoices = tables.invoices.select("invoice_id", code("folio"))
    return skew_safe_left_join(invoices, statements, "invoice_id")


def lines_with_allocations(spark: SparkSession, source: Source) -> DataFrame:
    """Join statement lines to their allocated cost centers, keeping unallocated lines."""
    tables = open_extracts(spark, source)
    allocations = tables.line_allocations.select(
        *LINE_KEY, code("cost_center")
    ).distinct()
    return skew_safe_join(
        allocations, tables.statement_lines.select(*LINE_KEY), LINE_KEY, "right"
    )


def allocation_paths(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Left join posted invoices to their statements, lines and cost centers."""
    tables = open_extracts(spark, source)
    invoices = invoices_with_statements(spark, tables)
    posted_invoices = semi_join(
        invoices, rules.get_posting_documents(tables, params), "folio"
    ).distinct()
    lines = lines_with_allocations(spark, tables).distinct()
    invoice_allocations = skew_safe_left_join(posted_invoices, lines, "statement_id")
    return invoice_allocations.select(
        "invoice_id", "folio", "statement_no", *LINE_KEY, "cost_center"
    )


def invoice_payables(spark: SparkSession, source: Source) -> DataFrame:
    """Join invoices to payables of any document type on the payable's derived folio."""
    tables = open_extracts(spark, source)
    payables = tables.ap_documents.select(
        payable_folio(), code("doc_type"), "posting_period"
    )
    invoices = tables.invoices.select(code("folio"), "invoice_id")
    return lookup_join(invoices, payables, "folio", payables.columns)


def unit_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Join buying units to projects on project code, for all companies."""
    tables = open_extracts(spark, source)
    projects = tables.projects.select(
        code("project_code"), "project_name", code("company_id")
    )
    return lookup_join(
        rules.get_buying_units(tables), projects, "project_code", projects.columns
    )


def supported_statements(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the statements that have a line, a logged status, a known buyer and a payable."""
    tables = open_extracts(spark, source)
    subcontracts_with_buyer = semi_join(
        rules.get_subcontract_facts(tables), rules.get_buyers(tables), "buyer_tax_id"
    )
    payables = rules.get_posting_documents(tables, params)
    statements = semi_join(tables.statements, tables.statement_lines, "statement_id")
    statements = semi_join(statements, tables.status_history, LOGGED_STATUS_KEY)
    statements = semi_join(statements, subcontracts_with_buyer, "subcontract_id")
    statements = semi_join(
        statements,
        semi_join(rules.get_invoice_facts(tables), payables, "folio"),
        "invoice_id",
    )
    return statements.select(tables.statements.columns)
