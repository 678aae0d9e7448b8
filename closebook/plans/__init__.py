"""Multi-step jobs that persist their results: the close, its backfill, postings and merges.

Each takes a `target` directory. If omitted, the job writes to a new scratch directory as a dry run.
"""

from closebook.plans.backfill import backfill_accrual_detail
from closebook.plans.close import month_end_close
from closebook.plans.posting import (
    ledger_add_measures,
    ledger_post_accruals,
    ledger_post_retentions,
    ledger_provision_cost,
)
from closebook.plans.publish import (
    publish_accrual_detail,
    publish_open_retentions,
    retention_report_export,
)
from closebook.plans.rebuild import ledger_rebuild
from closebook.plans.refresh import accrual_late_refresh, statement_upsert

__all__ = [
    "accrual_late_refresh",
    "backfill_accrual_detail",
    "ledger_add_measures",
    "ledger_post_accruals",
    "ledger_post_retentions",
    "ledger_provision_cost",
    "ledger_rebuild",
    "month_end_close",
    "publish_accrual_detail",
    "publish_open_retentions",
    "retention_report_export",
    "statement_upsert",
]
