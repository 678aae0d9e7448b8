"""Worksheets that list the source tables and the reports' intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.codes import code, payable_folio
from closebook.functions.periods import day_of
from closebook.operators.joins import lookup_join, semi_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import contract_context, open_retentions, rules
from closebook.reports.accruals import DETAIL_COLUMNS, build_accrual_rows
from closebook.sources.catalog import default_namespace, temporary_namespaces
from closebook.sources.extracts import Source, open_extracts
from closebook.sources.scratch import materialize, staged


def payables_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return all accounts-payable documents as stored."""
    return open_extracts(spark, source).ap_documents


def payables_with_folio(spark: SparkSession, source: Source) -> DataFrame:
    """Return all accounts-payable documents with the folio as the first column."""
    return open_extracts(spark, source).ap_documents.select(payable_folio(), "*")


def project_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `projects` view from the accounting namespace."""
    with (
        temporary_namespaces(spark, folder, ["projects"]) as namespaces,
        default_namespace(spark, namespaces.accounting),
    ):
        return spark.table("projects")


def subcontracts_across_databases(
    spark: SparkSession, folder: str, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Join procurement subcontracts to accounting projects, reading all tables from the catalog."""
    required_tables = ["subcontracts", "contract_origins", "org_units", "projects"]
    with temporary_namespaces(spark, folder, required_tables) as namespaces:
        return contract_context(spark, namespaces.extracts(spark), params)


def projects_by_unit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the buying units that have a subcontract, with their project's name and status."""
    tables = open_extracts(spark, source)
    active_units = semi_join(
        rules.get_buying_units(tables), tables.subcontracts, "org_id"
    )
    projects = tables.projects.select(
        code("project_code"), "project_name", "project_status"
    )
    return lookup_join(active_units, projects, "project_code", projects.columns)


def statement_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the accrual detail's statement-level columns for all statements."""
    statements = rules.get_statement_facts(open_extracts(spark, source))
    return statements.select(
        [name for name in DETAIL_COLUMNS if name in statements.columns]
    )


def charged_cost_centers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each statement's distinct cost centers, including null."""
    allocations = open_extracts(spark, source).line_allocations
    return allocations.select("statement_id", code("cost_center")).distinct()


def accrual_postings(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the creation window's distinct accruals per invoice date and posting period."""
    columns = (*DETAIL_COLUMNS, "ap_posting_period", "issued_at")
    accruals = build_accrual_rows(open_extracts(spark, source), params, columns)
    return (
        accruals.withColumn("issued_date", day_of("issued_at"))
        .drop("issued_at")
        .distinct()
    )


def accrued_statement_details(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the window's accrual detail, deduplicated across invoice dates and posting periods."""
    return accrual_postings(spark, source, params).select(*DETAIL_COLUMNS).distinct()


def staged_retentions(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return a snapshot of the open retentions that is unaffected by later source changes."""
    snapshot = materialize(open_retentions(spark, source, params), "open-retentions")
    with staged(snapshot, "open_retentions") as name:
        return spark.table(name)


def ledger_by_project(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger sorted by its second column, nulls first, to match the ledger report."""
    ledger = open_extracts(spark, source).ledger
    return ledger.orderBy(2, "posting_period", "cost_item", "booked_cost")
