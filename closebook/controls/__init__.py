"""Data quality checks and reconciliations for missing, duplicate or incorrect report rows."""

from closebook.controls.exclusions import (
    accrual_exclusion_reasons,
    ledger_accrual_gaps,
    ledger_retention_gaps,
    retention_exceptions,
    status_history_gaps,
)
from closebook.controls.integrity import broken_links, source_key_audit
from closebook.controls.movements import retention_movement_gaps
from closebook.controls.payables import (
    ap_posting_cutoff,
    folio_near_matches,
    invoice_ap_match,
    repeated_ap_postings,
    statement_ap_amount_match,
)
from closebook.controls.statements import (
    duplicate_billing,
    fx_rate_exceptions,
    statement_amount_outliers,
    statement_validation,
)
from closebook.controls.trails import (
    allocation_amount_check,
    invoice_allocation_trace,
    line_cost_centers,
    origin_subcontracts,
)

__all__ = [
    "accrual_exclusion_reasons",
    "allocation_amount_check",
    "ap_posting_cutoff",
    "broken_links",
    "duplicate_billing",
    "folio_near_matches",
    "fx_rate_exceptions",
    "invoice_allocation_trace",
    "invoice_ap_match",
    "ledger_accrual_gaps",
    "ledger_retention_gaps",
    "line_cost_centers",
    "origin_subcontracts",
    "repeated_ap_postings",
    "retention_exceptions",
    "retention_movement_gaps",
    "source_key_audit",
    "statement_amount_outliers",
    "statement_ap_amount_match",
    "statement_validation",
    "status_history_gaps",
]
