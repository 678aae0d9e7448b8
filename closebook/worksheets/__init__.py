"""Diagnostic worksheets, each running one report step in isolation over the full source data.

Use them to debug an unexpected figure: they show which rows pass a filter, what a join matches,
or what a derived column evaluates to. They are built from the same rules as the reports.
"""

from closebook.worksheets.derivations import (
    converted_amounts,
    creation_day_stamps,
    creation_periods,
    creation_years_and_months,
    invoice_periods,
    payable_folios,
    statement_dates,
    subcontract_balances,
    vat_withholding,
)
from closebook.worksheets.links import (
    allocation_paths,
    invoice_payables,
    invoices_with_statements,
    lines_with_allocations,
    logged_status_changes,
    statement_and_contract_statuses,
    statement_parties,
    supported_statements,
    unit_projects,
)
from closebook.worksheets.listings import (
    accrual_postings,
    accrued_statement_details,
    charged_cost_centers,
    ledger_by_project,
    payables_listing,
    payables_with_folio,
    project_listing,
    projects_by_unit,
    staged_retentions,
    statement_headers,
    subcontracts_across_databases,
)
from closebook.worksheets.selections import (
    accruing_charges,
    accruing_statements,
    closing_ledger_rows,
    closing_month_statements,
    invoice_postings,
    other_month_invoices,
    reporting_company_projects,
    statements_by_cutoff,
    statements_with_vat,
    unsettled_retentions,
    window_statements,
)

__all__ = [
    "accrual_postings",
    "accrued_statement_details",
    "accruing_charges",
    "accruing_statements",
    "allocation_paths",
    "charged_cost_centers",
    "closing_ledger_rows",
    "closing_month_statements",
    "converted_amounts",
    "creation_day_stamps",
    "creation_periods",
    "creation_years_and_months",
    "invoice_payables",
    "invoice_periods",
    "invoice_postings",
    "invoices_with_statements",
    "ledger_by_project",
    "lines_with_allocations",
    "logged_status_changes",
    "other_month_invoices",
    "payable_folios",
    "payables_listing",
    "payables_with_folio",
    "project_listing",
    "projects_by_unit",
    "reporting_company_projects",
    "staged_retentions",
    "statement_and_contract_statuses",
    "statement_dates",
    "statement_headers",
    "statement_parties",
    "statements_by_cutoff",
    "statements_with_vat",
    "subcontract_balances",
    "subcontracts_across_databases",
    "supported_statements",
    "unit_projects",
    "unsettled_retentions",
    "vat_withholding",
    "window_statements",
]
