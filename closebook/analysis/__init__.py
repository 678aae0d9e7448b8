"""Totals, aging and trend analyses for the reports, deduplicated by statement or subcontract."""

from closebook.analysis.accruals import (
    accrual_audit_sample,
    accrual_cost_center_split,
    accrual_rollforward,
    accrual_subtotals,
    accrual_totals,
)
from closebook.analysis.attribution import payable_cost_attribution
from closebook.analysis.invoicing import invoice_lag_triangle, uninvoiced_statements
from closebook.analysis.journal import accrual_journal
from closebook.analysis.ledger import ledger_period_shifts, project_cost_to_date
from closebook.analysis.movements import (
    retention_balance_as_of,
    retention_release_matching,
)
from closebook.analysis.retentions import (
    org_tree_retentions,
    retention_aging,
    retention_balances,
    retention_revaluation,
    retention_share_of_billing,
)
from closebook.analysis.sketches import (
    approx_amount_quantiles,
    approx_cost_center_statements,
)
from closebook.analysis.statuses import (
    contract_statement_statuses,
    status_backlog_by_month,
    status_durations,
)
from closebook.analysis.vendors import (
    accrual_aging,
    top_accrued_vendors,
    vendor_exposure,
    vendor_groups,
)

__all__ = [
    "accrual_aging",
    "accrual_audit_sample",
    "accrual_cost_center_split",
    "accrual_journal",
    "accrual_rollforward",
    "accrual_subtotals",
    "accrual_totals",
    "approx_amount_quantiles",
    "approx_cost_center_statements",
    "contract_statement_statuses",
    "invoice_lag_triangle",
    "ledger_period_shifts",
    "org_tree_retentions",
    "payable_cost_attribution",
    "project_cost_to_date",
    "retention_aging",
    "retention_balance_as_of",
    "retention_balances",
    "retention_release_matching",
    "retention_revaluation",
    "retention_share_of_billing",
    "status_backlog_by_month",
    "status_durations",
    "top_accrued_vendors",
    "uninvoiced_statements",
    "vendor_exposure",
    "vendor_groups",
]
