"""Streaming jobs that incrementally update materialized results.

Accounting records must be processed however late they arrive, so a watermark could never evict
state. The jobs therefore keep their state in Parquet tables rather than in Spark's state store.
These tables can grow without bound and allow hot keys to be split.

Every job can be stopped at any time and restarted on the same `target` directory, and its result
is independent of micro-batch boundaries.
"""

from closebook.streaming.billing import follow_invoice_matches, follow_monthly_billing
from closebook.streaming.jobs import StreamJob, read_feed
from closebook.streaming.reports import follow_accrual_detail, follow_open_retentions
from closebook.streaming.statuses import follow_current_status, follow_overdue_approvals

__all__ = [
    "StreamJob",
    "follow_accrual_detail",
    "follow_current_status",
    "follow_invoice_matches",
    "follow_monthly_billing",
    "follow_open_retentions",
    "follow_overdue_approvals",
    "read_feed",
]
