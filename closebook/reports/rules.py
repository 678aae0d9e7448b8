"""Table-level business rules for the month-end close."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.codes import (
    code,
    code_in,
    label_in,
    payable_folio,
    withholds_vat,
)
from closebook.functions.money import converted, sum_money
from closebook.functions.periods import day_of, period_of
from closebook.operators.bitsets import BLOCK_COLUMN, intersect_bitsets, pack_bitsets
from closebook.params import CloseParams
from closebook.sources.extracts import Extracts

LINE_KEY = ("statement_id", "line_id")
LOGGED_STATUS_KEY = ("statement_id", "status_id")


def get_statement_facts(tables: Extracts) -> DataFrame:
    """Return statements with derived dates, creation period and amount in home currency."""
    return tables.statements.withColumns(
        {
            "created_date": day_of("created_at"),
            "approved_date": day_of("approved_at"),
            "created_period": period_of("created_at"),
            "converted_amount": converted("amount"),
        }
    )


def get_subcontract_facts(tables: Extracts) -> DataFrame:
    """Return subcontracts with trimmed tax ids and retention amounts in home currency."""
    return tables.subcontracts.select(
        "subcontract_id",
        "contract_no",
        "contract_name",
        "contract_seq",
        "origin_id",
        "org_id",
        "retained_net",
        "returned_net",
        code("buyer_tax_id"),
        code("vendor_tax_id"),
        withholds_vat(),
        F.col("status_id").alias("contract_status_id"),
        F.col("fx_rate").alias("contract_rate"),
        converted("retained_net").alias("retained_amount"),
        converted("returned_net").alias("returned_amount"),
    )


def get_invoice_facts(tables: Extracts) -> DataFrame:
    """Return invoices with their trimmed folio and issue period."""
    return tables.invoices.select(
        "invoice_id",
        code("folio"),
        "issued_at",
        period_of("issued_at").alias("invoice_period"),
    )


def filter_complete_history(history: DataFrame) -> DataFrame:
    """Return status changes with a non-null statement id, status id and timestamp."""
    columns = ("statement_id", "status_id", "changed_at")
    return history.where(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    ).select(*columns)


def get_statuses_by_label(tables: Extracts, labels: Iterable[str]) -> DataFrame:
    """Return statuses whose label is in `labels`."""
    return tables.statuses.where(label_in("status_label", labels))


def get_contract_statuses(tables: Extracts) -> DataFrame:
    """Return the status lookup with its columns aliased for joining to subcontracts."""
    return tables.statuses.select(
        F.col("status_id").alias("contract_status_id"),
        F.col("status_name").alias("contract_status"),
    )


def get_reporting_projects(tables: Extracts, params: CloseParams) -> DataFrame:
    """Return projects that belong to the reporting companies."""
    return tables.projects.where(code_in("company_id", params.companies)).select(
        code("project_code"), "project_name", code("company_id"), "project_status"
    )


def get_buying_units(tables: Extracts) -> DataFrame:
    """Return each org unit with the project it purchases for."""
    return tables.org_units.select("org_id", code("project_code"))


def get_buyers(tables: Extracts) -> DataFrame:
    """Return the buyer tax id and legal name of each org unit."""
    return tables.org_units.select(
        F.rtrim("tax_id").alias("buyer_tax_id"), "legal_name"
    )


def get_posting_documents(tables: Extracts, params: CloseParams) -> DataFrame:
    """Return AP documents that post an invoice, with all stored columns plus its `folio`."""
    documents = tables.ap_documents.where(code_in("doc_type", [params.ap_doc_type]))
    return documents.select("*", payable_folio())


def get_accruing_allocations(tables: Extracts, params: CloseParams) -> DataFrame:
    """Return allocations whose cost centre is neither null nor excluded."""
    is_excluded = code_in("cost_center", params.excluded_cost_centers)
    allocations = tables.line_allocations.where(
        F.col("cost_center").isNotNull() & ~is_excluded
    )
    return allocations.select(*LINE_KEY, code("cost_center"), "allocated_amount")


def get_charged_cost_centers(tables: Extracts, params: CloseParams) -> DataFrame:
    """Return accruing cost centres for existing statement lines, at most once per 64-line block."""
    group_keys = ("statement_id", "cost_center")
    allocation_bitsets = pack_bitsets(
        get_accruing_allocations(tables, params), group_keys, "line_id", "charged"
    )
    line_bitsets = pack_bitsets(
        tables.statement_lines, ["statement_id"], "line_id", "existing"
    )
    return (
        allocation_bitsets.join(line_bitsets, ["statement_id", BLOCK_COLUMN])
        .where(intersect_bitsets("charged", "existing") != 0)
        .select(*group_keys)
    )


def aggregate_allocations(
    allocations: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate `allocations` on their raw values, then count and sum them by `group_keys`."""
    return (
        allocations.distinct()
        .withColumn("cost_center", code("cost_center"))
        .groupBy(*group_keys)
        .agg(F.count("*"), sum_money("allocated_amount"))
        .toDF(*group_keys, "allocations", "allocated_total")
    )


def invoiced_in_another_month() -> Column:
    """Return a predicate for invoices issued outside their statement's creation month."""
    return F.col("created_period") != F.col("invoice_period")


def retention_balance() -> Column:
    """Return the outstanding retention in home currency, or null if an amount or rate is null."""
    return F.col("retained_amount") - F.col("returned_amount")
