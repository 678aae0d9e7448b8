"""Refresh stored results with late-arriving or corrected records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.periods import on_or_before
from closebook.operators.latest import get_latest_rows
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import accrual_amounts
from closebook.sources.changes import ChangeTable, find_changed_partitions
from closebook.sources.extracts import Source, open_extracts
from closebook.sources.schemas import SCHEMAS
from closebook.sources.scratch import materialize, new_scratch_path
from closebook.sources.versioned import VersionedTable


def statement_upsert(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Upsert the latest record for each statement into the target table and return the table.

    Rows recorded by the end of the closing month are merged first, followed by the remaining rows.
    """
    table = open_statement_table(
        spark, target or new_scratch_path(spark, "current-statements")
    )
    for batch in _split_by_arrival(
        open_extracts(spark, source).statements, params.closing_day
    ):
        table.merge(batch)
    return table.read()


def open_statement_table(spark: SparkSession, target: str) -> ChangeTable:
    """Open the current statements table. Batch merges are idempotent and order-independent."""
    return ChangeTable(
        spark, target, SCHEMAS["statements"], "statement_id", current_statements
    )


def current_statements(statements: DataFrame) -> DataFrame:
    """Return the latest record for each statement by `recorded_at`, with all columns."""
    return get_latest_rows(statements, ["statement_id"], "recorded_at")


def accrual_late_refresh(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Refresh the stored accrual amounts with data that arrived after the cutoff and return them.

    The first run stores the amounts as of the cutoff. Every run then recomputes them from the full
    input and overwrites the changed months, flagging new amounts with `is_late`. Payables, lines
    and history have no arrival timestamp, so any statement may be affected and all are reprocessed.
    A table built with different rules, a different window or a different cutoff is rejected.
    """
    tables = open_extracts(spark, source)
    target = target or new_scratch_path(spark, "accrual-amounts")
    table = VersionedTable(spark, target, partition_by="created_period")
    scope = [params.period_from, params.period_to, params.cutoff.isoformat()]
    metadata = {"rules": params.accrual_rules | {"scope": scope}}
    table.require_note("rules", metadata["rules"])

    if not table.exists:
        timestamped_tables = ("statements", "invoices")
        cutoff_snapshots = {
            name: _split_by_arrival(tables[name], params.cutoff)[0]
            for name in timestamped_tables
        }
        initial = accrual_amounts(spark, tables.replace(**cutoff_snapshots), params)
        table.overwrite(initial.withColumn("is_late", F.lit(False)), metadata)

    current = materialize(accrual_amounts(spark, tables, params), "accrual-amounts")
    if changed_periods := find_changed_partitions(
        table.read(), current, table.partition
    ):
        join_key = F.struct(*current.columns).alias("amount")
        existing = table.read(changed_periods).select(join_key, "is_late")
        updates = current.where(table.partition.isin(changed_periods)).select(join_key)
        flagged = updates.join(existing, "amount", "left").select("amount.*", "is_late")
        table.replace_partitions(flagged.fillna({"is_late": True}), changed_periods)
    return table.read()


def _split_by_arrival(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows recorded on or before `cutoff` and rows with a later or null time."""
    is_on_time = on_or_before("recorded_at", cutoff)
    return df.where(is_on_time), df.where(~is_on_time | F.col("recorded_at").isNull())
