"""Streaming jobs that incrementally update the accrual detail and open retentions reports.

All tables except the streaming source are snapshotted when the job is created, and the static side
of the query is materialized once. Every micro-batch scans that result and the stored report for
the affected months.
"""

from pyspark.sql import DataFrame

from closebook.operators.joins import lookup_join, semi_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import accruals
from closebook.reports.accruals import DETAIL_COLUMNS
from closebook.reports.retentions import (
    RETENTION_COLUMNS,
    get_qualifying_statements,
    get_unsettled_subcontracts,
)
from closebook.sources.extracts import Source, open_extracts
from closebook.sources.scratch import materialize
from closebook.sources.versioned import VersionedTable
from closebook.streaming.jobs import StreamJob


def follow_accrual_detail(
    ap_documents: DataFrame, source: Source, target: str, params: CloseParams = DEFAULTS
) -> StreamJob:
    """Update the closing month's accrual detail as payables are posted."""
    spark = ap_documents.sparkSession
    tables = accruals.prune_to_window(
        open_extracts(spark, source), params.closing_month_only()
    )
    statements = accruals.get_logged_statements(tables, params)
    invoices = accruals.get_eligible_invoices(tables, params)
    accrual_candidates = materialize(
        accruals.accrue(
            statements, invoices, tables, params, (*DETAIL_COLUMNS, "folio")
        ),
        "accrual-candidates",
    )
    report = VersionedTable(spark, f"{target}/accrual_detail")
    report.ensure(accrual_candidates.drop("folio").schema)

    def process_batch(batch: DataFrame) -> None:
        payables = accruals.get_eligible_payables(
            tables.replace(ap_documents=batch), params
        )
        posted_accruals = semi_join(accrual_candidates, payables, "folio")
        report.insert_missing(posted_accruals.select(*DETAIL_COLUMNS).distinct())

    return StreamJob(ap_documents, process_batch, target, report.read, [report])


def follow_open_retentions(
    statements: DataFrame, source: Source, target: str, params: CloseParams = DEFAULTS
) -> StreamJob:
    """Update the open retentions report as payment statements arrive."""
    spark = statements.sparkSession
    tables = open_extracts(spark, source)
    subcontract_columns = [
        "subcontract_id",
        *(name for name in RETENTION_COLUMNS if name != "period"),
    ]
    unsettled_subcontracts = materialize(
        get_unsettled_subcontracts(tables, params, subcontract_columns)
        .select(subcontract_columns)
        .distinct(),
        "unsettled-subcontracts",
    )
    qualifying_statements = get_qualifying_statements(
        tables.replace(statements=statements), params
    )
    subcontract_periods = qualifying_statements.select("subcontract_id", "period")
    report = VersionedTable(spark, f"{target}/open_retentions", partition_by="period")
    report.ensure(
        subcontract_periods.join(unsettled_subcontracts, "subcontract_id")
        .select(*RETENTION_COLUMNS)
        .schema
    )

    def process_batch(batch: DataFrame) -> None:
        periods = [row.period for row in batch.select("period").distinct().collect()]
        retentions = lookup_join(
            unsettled_subcontracts, batch, "subcontract_id", ["period"]
        ).select(*RETENTION_COLUMNS)
        report.insert_missing(retentions.distinct(), among=report.read(periods))

    return StreamJob(subcontract_periods, process_batch, target, report.read, [report])
