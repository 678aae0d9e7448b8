"""Accrual reports: work claimed in one month and invoiced in another.

A statement accrues on a cost centre when all of these conditions hold:

1. It was created within the reporting window and is subject to VAT.
2. Its status is a configured accrual status and appears in its status history.
3. Its subcontract belongs to a reporting company.
4. One of its lines is allocated to the cost centre, and that cost centre is not excluded.
5. It has a posted invoice that was issued in a different month.

The full statement amount is repeated for each of its cost centres rather than split, so summing
these reports overstates the accrual. Use `closebook.analysis` for accurate totals.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import code, payable_folio
from closebook.functions.periods import in_periods, on_or_after, on_or_before
from closebook.operators.joins import (
    select_distinct,
    lookup_join,
    semi_join,
    skew_safe_join,
    star_join,
)
from closebook.operators.latest import get_latest_rows
from closebook.operators.pruning import (
    BloomFilter,
    build_key_bound_filters,
    should_prune,
)
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.reports.contracts import get_reporting_subcontracts
from closebook.sources.extracts import Extracts, Source, open_extracts

ELIGIBLE_COLUMNS = (
    "statement_id",
    "subcontract_id",
    "company_id",
    "project_code",
    "vendor_tax_id",
    "cost_center",
    "created_period",
    "invoice_period",
    "converted_amount",
)
DETAIL_COLUMNS = (
    "project_code",
    "project_name",
    "statement_no",
    "vendor_name",
    "approved_date",
    "status_label",
    "created_period",
    "withholds_vat",
    "created_date",
    "converted_amount",
    "vendor_tax_id",
    "with_vat",
    "invoice_period",
    "company_id",
    "cost_center",
)
AMOUNT_COLUMNS = (
    "company_id",
    "project_code",
    "cost_center",
    "created_period",
    "converted_amount",
)
_DETAIL_TABLES = ("status_history", "statement_lines", "line_allocations")


def eligible_allocations(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """List the statement and cost centre pairs eligible for accrual across the creation window."""
    return build_accrual_rows(open_extracts(spark, source), params, ELIGIBLE_COLUMNS)


def accrual_detail(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """List the statements created in the closing month but invoiced in another, by cost centre."""
    return build_accrual_rows(
        open_extracts(spark, source), params.closing_month_only(), DETAIL_COLUMNS
    )


def accrual_amounts(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """List the distinct accrued amounts per company, project, cost item and month of the window.

    Amounts are deduplicated, not summed: different statements with equal amounts yield one row.
    """
    amounts = build_accrual_rows(open_extracts(spark, source), params, AMOUNT_COLUMNS)
    return amounts.withColumnRenamed("cost_center", "cost_item")


def accruals_by_legal_name(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    legal_name: str = "Constructora Velquimbra S.A.",
) -> DataFrame:
    """Filter the accrual detail to one buyer: `params.legal_name` if set, else `legal_name`."""
    params = replace(params, legal_name=params.legal_name or legal_name)
    return accrual_detail(spark, source, params)


def accruals_by_ap_period(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Filter the accrual detail to one AP posting period, by default the window's last month."""
    params = replace(
        params, ap_posting_period=params.ap_posting_period or params.period_to
    )
    return accrual_detail(spark, source, params)


def accruals_with_ap_period(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the accrual detail with one row per accrual and AP posting period."""
    columns = (DETAIL_COLUMNS[0], "ap_posting_period", *DETAIL_COLUMNS[1:])
    return build_accrual_rows(
        open_extracts(spark, source), params.closing_month_only(), columns
    )


def accrual_detail_as_of_close(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Restate the accrual detail using each statement's status as of month end."""
    tables = prune_to_window(open_extracts(spark, source), params.closing_month_only())
    status_changes = rules.filter_complete_history(tables.status_history).where(
        on_or_before("changed_at", params.closing_day)
    )
    statements = skew_safe_join(
        rules.get_statement_facts(tables).drop("status_id"),
        get_latest_rows(status_changes, ["statement_id"], "changed_at"),
        "statement_id",
    )
    invoices = get_posted_invoices(tables, params, DETAIL_COLUMNS)
    return accrue(statements, invoices, tables, params, DETAIL_COLUMNS)


def build_accrual_rows(
    tables: Extracts, params: CloseParams, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct values of `columns` for all accruals in the window.

    `columns` may include any statement, status, invoice, payable, subcontract or cost centre
    attribute. Only the requested columns are carried through the joins.
    """
    tables = prune_to_window(tables, params)
    statements = get_logged_statements(tables, params)
    return accrue(
        statements,
        get_posted_invoices(tables, params, columns),
        tables,
        params,
        columns,
    )


def select_distinct_amounts(accruals: DataFrame) -> DataFrame:
    """Select the distinct accrual amounts, renaming `cost_center` to match the ledger key."""
    return (
        accruals.select(*AMOUNT_COLUMNS)
        .distinct()
        .withColumnRenamed("cost_center", "cost_item")
    )


def prune_to_window(tables: Extracts, params: CloseParams) -> Extracts:
    """Filter statements by window and VAT (rule 1), and prune the large tables to related rows.

    A Bloom filter on statement ids drops unrelated rows before any shuffle. Single-month windows
    over large tables are pruned further; see `_prune_to_month`. All filters are evaluated lazily
    in the query plan, so no Spark job runs here, and pruning does not affect the results.
    """
    statements = tables.statements.where(
        in_periods("created_at", params.period_from, params.period_to)
        & (F.col("with_vat") == params.with_vat)
    )
    related_tables = (tables[name] for name in (*_DETAIL_TABLES, "invoices"))
    if params.period_from == params.period_to and should_prune(*related_tables):
        tables = _prune_to_month(tables, statements)
    statement_filter = BloomFilter(statements, "statement_id")
    detail_tables = {
        name: statement_filter.sift(tables[name]) for name in _DETAIL_TABLES
    }
    return tables.replace(statements=statements, **detail_tables)


def _prune_to_month(tables: Extracts, statements: DataFrame) -> Extracts:
    """Skip files from other months and drop their invoices and payables before any shuffle.

    File skipping uses the bounds of the month's ids. Payables have no id and may be posted in any
    month, so Bloom filters are applied transitively: from statements to invoices by id, then from
    the remaining invoices to payables by folio.
    """
    statement_range, invoice_range = build_key_bound_filters(
        statements, "statement_id", "invoice_id"
    )
    detail_tables = {
        name: tables[name].where(statement_range) for name in _DETAIL_TABLES
    }
    invoices = BloomFilter(statements, "invoice_id").sift(
        tables.invoices.where(invoice_range)
    )
    folio_filter = BloomFilter(invoices.select(code("folio")).dropna(), "folio")
    return tables.replace(invoices=invoices, **detail_tables).transform(
        "ap_documents",
        lambda df: folio_filter.sift(df.select("*", payable_folio())).drop("folio"),
    )


def get_logged_statements(tables: Extracts, params: CloseParams) -> DataFrame:
    """Return statements whose current status is an accrual status and appears in their history."""
    accrual_statuses = rules.get_statuses_by_label(tables, params.accrual_statuses)
    history = tables.status_history.join(accrual_statuses, "status_id", "left_semi")
    return semi_join(
        rules.get_statement_facts(tables), history, rules.LOGGED_STATUS_KEY
    )


def get_eligible_invoices(tables: Extracts, params: CloseParams) -> DataFrame:
    """Return invoices issued on or after `params.invoiced_from`, or all invoices if it is unset."""
    invoices = rules.get_invoice_facts(tables)
    if params.invoiced_from:
        invoices = invoices.where(on_or_after("issued_at", params.invoiced_from))
    return invoices


def get_eligible_payables(tables: Extracts, params: CloseParams) -> DataFrame:
    """Return posting document folios and periods, filtered by `params.ap_posting_period` if set."""
    payables = rules.get_posting_documents(tables, params)
    if params.ap_posting_period:
        payables = payables.where(F.col("posting_period") == params.ap_posting_period)
    return payables.select("folio", F.col("posting_period").alias("ap_posting_period"))


def get_posted_invoices(
    tables: Extracts, params: CloseParams, columns: Sequence[str]
) -> DataFrame:
    """Return eligible invoices with a payable, adding `ap_posting_period` if it is in `columns`."""
    invoices = get_eligible_invoices(tables, params)
    payables = get_eligible_payables(tables, params)
    return lookup_join(invoices, payables, "folio", columns)


def accrue(
    statements: DataFrame,
    invoices: DataFrame,
    tables: Extracts,
    params: CloseParams,
    columns: Sequence[str],
) -> DataFrame:
    """Join pre-filtered `statements` and `invoices`, and apply the remaining accrual rules.

    Selective joins run first. The cost centre join fans out rows, so it runs last.
    """
    # Statuses are a small, fixed lookup. Use one partition to deduplicate without a shuffle.
    statuses = rules.get_statuses_by_label(tables, params.accrual_statuses).coalesce(1)
    subcontracts = get_reporting_subcontracts(
        tables, params, columns, params.legal_name
    )
    cost_centers = rules.get_charged_cost_centers(tables, params)
    if "cost_center" not in columns:
        cost_centers = select_distinct(cost_centers, "statement_id", columns)
    dimensions = {
        "status_id": select_distinct(statuses, "status_id", columns),
        "invoice_id": select_distinct(
            invoices, "invoice_id", [*columns, "invoice_period"]
        ),
        "subcontract_id": select_distinct(subcontracts, "subcontract_id", columns),
        "statement_id": cost_centers,
    }
    accruals = star_join(statements, dimensions).where(
        rules.invoiced_in_another_month()
    )
    return accruals.selectExpr(*columns).distinct()
