"""Streaming jobs that track each statement's latest status and alert on overdue approvals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.ordering import with_next
from closebook.params import AWAITING_APPROVAL
from closebook.reports.rules import filter_complete_history, get_statuses_by_label
from closebook.sources.changes import ChangeTable
from closebook.sources.extracts import Source, open_extracts
from closebook.sources.schemas import ID, TIME, build_schema
from closebook.sources.scratch import cached
from closebook.streaming.jobs import StreamJob

_KEY = "statement_id"
_WAITS_SCHEMA = build_schema(
    statement_id=ID, status_id=ID, waiting_since=TIME, ended_at=TIME
)


def follow_current_status(status_history: DataFrame, target: str) -> StreamJob:
    """Track each statement's latest status and first change time, allowing out-of-order events."""
    spark = status_history.sparkSession
    changes = filter_complete_history(status_history).withColumn(
        "first_changed_at", F.col("changed_at")
    )
    table = ChangeTable(
        spark,
        f"{target}/current_status",
        changes.schema,
        _KEY,
        _aggregate_status_changes,
    )
    return StreamJob(changes, table.merge, target, table.read, [table])


def follow_overdue_approvals(
    status_history: DataFrame,
    source: Source,
    target: str,
    max_wait: timedelta = timedelta(days=7),
) -> StreamJob:
    """Maintain alerts for open or completed approval waits that exceed `max_wait`.

    A wait ends at the statement's next status change. An open wait is measured up to the latest
    event time across all statements. That time is stored in the waits table's metadata, so a wait
    can become overdue without its row being rewritten. A late-arriving change that shortens a wait
    enough retracts its alert.
    """
    spark = status_history.sparkSession
    changes = filter_complete_history(status_history)
    waiting_statuses = get_statuses_by_label(
        open_extracts(spark, source), [AWAITING_APPROVAL]
    )
    history_table = ChangeTable(
        spark, f"{target}/history", changes.schema, _KEY, DataFrame.distinct
    )
    waits_table = ChangeTable(
        spark, f"{target}/approval_waits", _WAITS_SCHEMA, _KEY, _keep_earliest_end_times
    )

    def get_latest_event_time() -> Column:
        return F.lit(waits_table.notes.get("latest_change")).cast(TIME)

    def process_batch(batch: DataFrame) -> None:
        history_table.merge(batch)
        (latest_event_time,) = batch.agg(
            F.greatest(F.max("changed_at"), get_latest_event_time()).cast("string")
        ).first()
        with cached(history_table.read_keys_of(batch)) as affected_history:
            waits_table.merge(
                _build_wait_intervals(affected_history, waiting_statuses),
                {"latest_change": latest_event_time},
            )

    def read_alerts() -> DataFrame:
        wait_duration = F.coalesce("ended_at", get_latest_event_time()) - F.col(
            "waiting_since"
        )
        return (
            waits_table.read().where(wait_duration > F.lit(max_wait)).drop("status_id")
        )

    return StreamJob(
        changes, process_batch, target, read_alerts, [history_table, waits_table]
    )


def _aggregate_status_changes(changes: DataFrame) -> DataFrame:
    latest = F.max(F.struct("changed_at", "status_id"))
    return changes.groupBy("statement_id").agg(
        latest["status_id"].alias("status_id"),
        latest["changed_at"].alias("changed_at"),
        F.min("first_changed_at").alias("first_changed_at"),
    )


def _build_wait_intervals(changes: DataFrame, waiting_statuses: DataFrame) -> DataFrame:
    return (
        with_next(changes, ["statement_id"], ["changed_at", "status_id"], "following")
        .join(waiting_statuses, "status_id", "left_semi")
        .select("statement_id", "status_id", "changed_at", "following.changed_at")
        .toDF(*_WAITS_SCHEMA.names)
    )


def _keep_earliest_end_times(waits: DataFrame) -> DataFrame:
    """Keep the earliest end time per wait, since additional status changes can only shorten it."""
    return waits.groupBy(*_WAITS_SCHEMA.names[:-1]).agg(
        F.min("ended_at").alias("ended_at")
    )
