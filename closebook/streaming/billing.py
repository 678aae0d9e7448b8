"""Streaming jobs that match statements to invoices and aggregate them by subcontract and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.money import converted, sum_converted
from closebook.functions.periods import period_of
from closebook.operators.joins import lookup_join
from closebook.plans.refresh import current_statements, open_statement_table
from closebook.reports.rules import invoiced_in_another_month
from closebook.sources.changes import ChangeTable
from closebook.sources.scratch import cached
from closebook.streaming.jobs import StreamJob

MATCH_COLUMNS = (
    "statement_id",
    "invoice_id",
    "created_period",
    "invoice_period",
    "converted_amount",
)
BILLING_KEY = ("subcontract_id", "created_period")


def follow_invoice_matches(
    statements: DataFrame, invoices: DataFrame, target: str
) -> StreamJob:
    """Join statements to invoices in any arrival order and store the pairs whose months differ.

    A state table holds the output columns of every row received so far. Each micro-batch is joined
    only to the state rows that share its invoice ids.
    """
    spark = statements.sparkSession
    statement_events = statements.where(F.col("created_at").isNotNull()).select(
        "statement_id",
        "invoice_id",
        period_of("created_at").alias("created_period"),
        converted("amount").alias("converted_amount"),
    )
    invoice_events = invoices.where(F.col("issued_at").isNotNull()).select(
        "invoice_id", period_of("issued_at").alias("invoice_period")
    )
    events = statement_events.unionByName(
        invoice_events, allowMissingColumns=True
    ).select(*MATCH_COLUMNS)
    state_table, matches_table = (
        ChangeTable(
            spark, f"{target}/{name}", events.schema, "invoice_id", DataFrame.distinct
        )
        for name in ("arrivals", "invoice_matches")
    )

    def process_batch(batch: DataFrame) -> None:
        state_table.merge(batch)
        state = state_table.read_keys_of(batch)
        matches_table.merge(
            _join_statements_to_invoices(batch, state).union(
                _join_statements_to_invoices(state, batch)
            )
        )

    keyed_events = events.where(F.col("invoice_id").isNotNull())
    return StreamJob(
        keyed_events,
        process_batch,
        target,
        matches_table.read,
        [state_table, matches_table],
    )


def follow_monthly_billing(statements: DataFrame, target: str) -> StreamJob:
    """Maintain statement totals per subcontract and month, retracting rows that are corrected.

    Each micro-batch writes a delta for every total it changes. A state table holds the statements
    received so far, which determine the values to retract.
    """
    spark = statements.sparkSession
    state_table = open_statement_table(spark, f"{target}/statements")
    schema = _aggregate_billing(_build_billing_deltas(statements, 1)).schema
    totals_table = ChangeTable(
        spark, f"{target}/monthly_billing", schema, "subcontract_id", _aggregate_billing
    )

    def process_batch(batch: DataFrame) -> None:
        # Both tables record a batch count in their metadata, and the totals are committed first.
        # If the job stops between the two commits, the counts make the replayed batch idempotent.
        commit_metadata = {"batches": state_table.notes.get("batches", 0) + 1}
        if totals_table.notes != commit_metadata:
            with cached(state_table.read_keys_of(batch)) as before:
                after = current_statements(before.unionByName(batch))
                totals_table.merge(
                    _build_billing_deltas(after, 1).union(
                        _build_billing_deltas(before, -1)
                    ),
                    commit_metadata,
                )
        state_table.merge(batch, commit_metadata)

    return StreamJob(
        statements,
        process_batch,
        target,
        totals_table.read,
        [state_table, totals_table],
    )


def _join_statements_to_invoices(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    """Join statements in `left_events` to invoices in `right_events` where the months differ."""
    statements = left_events.where(F.col("created_period").isNotNull()).drop(
        "invoice_period"
    )
    invoices = right_events.where(F.col("invoice_period").isNotNull())
    pairs = lookup_join(statements, invoices, "invoice_id", ["invoice_period"])
    return pairs.where(invoiced_in_another_month()).select(*MATCH_COLUMNS)


def _build_billing_deltas(statements: DataFrame, sign: int) -> DataFrame:
    amount = converted("amount")
    return statements.select(
        "subcontract_id",
        period_of("created_at").alias("created_period"),
        F.lit(sign).alias("statement_count"),
        (amount if sign > 0 else -amount).alias("converted_total"),
    )


def _aggregate_billing(billing: DataFrame) -> DataFrame:
    totals = billing.groupBy(*BILLING_KEY).agg(
        F.sum("statement_count").alias("statement_count"),
        sum_converted("converted_total").alias("converted_total"),
    )
    return totals.where("statement_count != 0 OR converted_total != 0")
