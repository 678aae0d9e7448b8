"""Add the three provision measures to the ledger and populate them in a stored ledger.

Measures are computed per key, such as cost item and month, so every ledger row with that key gets
the full value. Each posting job first syncs the source ledger into the stored one, so the same
target can be reused across closes. The posting step is idempotent: it overwrites the measure and
never inserts or deletes rows.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.analysis.journal import compute_provision_shares
from closebook.functions.money import WHOLE_UNITS_TYPE, round_to_whole_units
from closebook.functions.names import quote_identifiers
from closebook.operators.joins import skew_safe_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import accrual_amounts, open_retentions
from closebook.reports.ledger import COST_ITEM_KEY, PROJECT_KEY, build_join_keys
from closebook.reports.rules import retention_balance
from closebook.sources.changes import find_changed_partitions
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.scratch import materialize, new_scratch_path
from closebook.sources.versioned import VersionedTable

MEASURES = ("provision_cost", "statement_provisions", "retentions")


def ledger_add_measures(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Save the ledger as a new catalog table, add the three measure columns, and return it.

    Data files are written to `target`. If `name` is omitted, the catalog entry is then dropped.
    """
    table_name = name or f"ledger_{uuid4().hex}"
    ledger = open_extracts(spark, source).ledger
    ledger.write.saveAsTable(
        table_name, "parquet", path=target or new_scratch_path(spark, "ledger")
    )
    try:
        add_measures(spark, table_name)
        return spark.table(table_name)
    finally:
        if name is None:
            spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table_name})


def add_measures(spark: SparkSession, table_name: str) -> None:
    """Add missing measures to a catalog table as null columns, without rewriting data files."""
    if missing := _find_missing_measures(spark.table(table_name)):
        columns_ddl = ", ".join(f"{measure} {WHOLE_UNITS_TYPE}" for measure in missing)
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({columns_ddl})",
            {"table": table_name},
        )


def ledger_post_accruals(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Populate `statement_provisions` for the closing month and return the full stored ledger.

    The measure is the sum of the accrual amounts that the ledger report joins to each row.
    """
    tables = open_extracts(spark, source)
    amounts = accrual_amounts(spark, tables, params.closing_month_only())
    ledger = load_ledger(spark, tables, target)
    entries = amounts.withColumnRenamed("converted_amount", "amount")
    _post_month(ledger, params.period, "statement_provisions", entries)
    return ledger.read()


def ledger_post_retentions(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Populate `retentions` for all months and return the full stored ledger.

    The measure is the total balance of the retentions that the ledger report joins to each row.
    Only the posting period partitions in which it changes are rewritten.
    """
    tables = open_extracts(spark, source)
    entries = open_retentions(spark, tables, params).withColumn(
        "amount", retention_balance()
    )
    ledger = load_ledger(spark, tables, target)
    join_keys = build_join_keys(PROJECT_KEY, ["period"])
    totals = materialize(
        _aggregate_measure("retentions", entries, join_keys), "retention-sums"
    )
    posted = _with_measure(ledger.read(), totals, join_keys)
    if changed_periods := find_changed_partitions(
        ledger.read(), posted, ledger.partition
    ):
        ledger.replace_partitions(
            _with_measure(ledger.read(changed_periods), totals, join_keys),
            changed_periods,
        )
    return ledger.read()


def ledger_provision_cost(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Populate `provision_cost` for the closing month and return the full stored ledger.

    The measure is the cost item's cost including provisions: the month's booked cost plus the
    item's share of the month's statements that were not yet invoiced. Statement amounts are split
    by their allocations here, so the measure is additive across cost items.
    """
    tables = open_extracts(spark, source)
    shares = compute_provision_shares(tables, params).select(
        *PROJECT_KEY, "cost_center", "center_share"
    )
    ledger = load_ledger(spark, tables, target)
    entries = (
        ledger.read([params.period]).select(*COST_ITEM_KEY, "booked_cost").union(shares)
    )
    _post_month(
        ledger, params.period, "provision_cost", entries.toDF(*COST_ITEM_KEY, "amount")
    )
    return ledger.read()


def load_ledger(
    spark: SparkSession, tables: Extracts, target: str | None
) -> VersionedTable:
    """Sync the ledger at `target` to exactly the source rows, preserving posted measures.

    Each row inherits the measures of a stored row with the same codes and periods, even if its cost
    has changed. Only changed posting periods are rewritten, unless the schema has also changed.
    """
    ledger = VersionedTable(
        spark, target or new_scratch_path(spark, "ledger"), "posting_period"
    )
    null_measures = dict.fromkeys(
        _find_missing_measures(tables.ledger), F.lit(None).cast(WHOLE_UNITS_TYPE)
    )
    incoming = tables.ledger.withColumns(null_measures)
    if not ledger.exists:
        ledger.overwrite(incoming)
    elif incoming.dtypes != ledger.read().dtypes:
        ledger.overwrite(_with_posted_measures(incoming, ledger.read()))
    elif changed_periods := find_changed_partitions(
        ledger.read(), incoming.drop(*MEASURES), ledger.partition
    ):
        updates = incoming.where(ledger.partition.isin(changed_periods))
        ledger.replace_partitions(
            _with_posted_measures(updates, ledger.read(changed_periods)),
            changed_periods,
        )
    return ledger


def _with_posted_measures(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    join_key = F.struct(*COST_ITEM_KEY, "posting_period", "period").alias("_key")
    posted = existing.groupBy(join_key).agg(
        *[F.max(name).alias(f"_{name}") for name in MEASURES]
    )
    joined = skew_safe_join(incoming.select("*", join_key), posted, "_key", "left")
    merged_measures = {name: F.coalesce(f"_{name}", name) for name in MEASURES}
    return joined.withColumns(merged_measures).select(
        quote_identifiers(incoming.columns)
    )


def _find_missing_measures(ledger: DataFrame) -> list[str]:
    ledger_columns = {name.lower() for name in ledger.columns}
    return [measure for measure in MEASURES if measure not in ledger_columns]


def _post_month(
    ledger: VersionedTable, period: str, measure: str, entries: DataFrame
) -> None:
    join_keys = build_join_keys(COST_ITEM_KEY)
    posted = _with_measure(
        ledger.read([period]),
        _aggregate_measure(measure, entries, join_keys),
        join_keys,
    )
    ledger.replace_partitions(posted, [period])


def _aggregate_measure(
    measure: str, entries: DataFrame, join_keys: dict[str, Column]
) -> DataFrame:
    return (
        entries.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(round_to_whole_units(F.sum("amount")).alias(measure))
    )


def _with_measure(
    ledger: DataFrame, totals: DataFrame, join_keys: dict[str, Column]
) -> DataFrame:
    """Overwrite a measure in `ledger` with its value from `totals`, or null for unmatched rows."""
    unposted = ledger.drop(totals.columns[-1]).withColumns(join_keys)
    return skew_safe_join(unposted, totals, list(join_keys), "left").select(
        quote_identifiers(ledger.columns)
    )
