"""Month-end close reports: accruals, retentions, and their joins to the provisions ledger."""

from closebook.reports.accruals import (
    accrual_amounts,
    accrual_detail,
    accrual_detail_as_of_close,
    accruals_by_ap_period,
    accruals_by_legal_name,
    accruals_with_ap_period,
    eligible_allocations,
)
from closebook.reports.contracts import contract_context
from closebook.reports.ledger import (
    accruals_invoiced_from,
    ledger_accruals,
    ledger_retentions,
)
from closebook.reports.retentions import open_retentions, retentions_by_project_status

__all__ = [
    "accrual_amounts",
    "accrual_detail",
    "accrual_detail_as_of_close",
    "accruals_by_ap_period",
    "accruals_by_legal_name",
    "accruals_invoiced_from",
    "accruals_with_ap_period",
    "contract_context",
    "eligible_allocations",
    "ledger_accruals",
    "ledger_retentions",
    "open_retentions",
    "retentions_by_project_status",
]
