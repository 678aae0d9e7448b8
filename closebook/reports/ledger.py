"""Join accruals and retentions to the provisions ledger.

The two reports join on different period columns: accruals on the ledger's `posting_period`,
retentions on its `period`. Both are inner joins, and both pass every ledger column through
unchanged, including columns outside this library's schema.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import code_in
from closebook.functions.names import quote_identifiers
from closebook.functions.periods import first_day
from closebook.operators.joins import fan_out_join, skew_safe_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports.accruals import accrual_amounts
from closebook.reports.retentions import open_retentions
from closebook.sources.extracts import Source, open_extracts
from closebook.sources.scratch import materialize, staged

PROJECT_KEY = ("company_id", "project_code")
COST_ITEM_KEY = (*PROJECT_KEY, "cost_item")


def ledger_accruals(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Join the closing month's distinct accrual amounts to their ledger rows.

    A ledger row appears once per distinct amount. Rows are sorted by the ledger's second column.
    """
    tables = open_extracts(spark, source)
    amounts = accrual_amounts(spark, tables, params.closing_month_only())
    return attach_accruals(tables.ledger, amounts, params.period)


def accruals_invoiced_from(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Join the ledger to accruals invoiced on or after a given date.

    The date is `params.invoiced_from`, which defaults to the first day of the window's last month.
    """
    params = replace(
        params, invoiced_from=params.invoiced_from or first_day(params.period_to)
    )
    return ledger_accruals(spark, source, params)


def ledger_retentions(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Join each open retention to every ledger row with the same project and month.

    The full amounts are repeated on each matching ledger row, regardless of cost item.
    """
    tables = open_extracts(spark, source)
    ledger = tables.ledger.where(code_in("company_id", params.companies))
    retentions = materialize(open_retentions(spark, tables, params), "open-retentions")
    with staged(retentions, "open_retentions") as staging_table:
        return attach_retentions(ledger, spark.table(staging_table))


def attach_accruals(ledger: DataFrame, amounts: DataFrame, period: str) -> DataFrame:
    """Join the ledger rows posted in `period` to `amounts`, appending `accrual_amount`."""
    join_keys = build_join_keys(COST_ITEM_KEY)
    posted = ledger.where(F.col("posting_period") == period).withColumns(join_keys)
    accrued = (
        amounts.where(F.col("created_period") == period)
        .withColumns(join_keys)
        .select(*join_keys, F.col("converted_amount").alias("accrual_amount"))
    )
    joined = skew_safe_join(posted, accrued, list(join_keys)).drop(*join_keys)
    # Secondary sort keys reduce skew by letting a large project span several range partitions.
    return joined.orderBy(
        quote_identifiers(ledger.columns)[1], "cost_item", "accrual_amount"
    )


def attach_retentions(ledger: DataFrame, retentions: DataFrame) -> DataFrame:
    """Join ledger rows to retentions, prefixing conflicting retention column names with `ret_`."""
    join_keys = build_join_keys(PROJECT_KEY, ["period"])
    ledger_columns = {name.lower() for name in ledger.columns}
    rename_map = {
        name: f"ret_{name}" for name in retentions.columns if name in ledger_columns
    }
    retentions = retentions.withColumns(join_keys).withColumnsRenamed(rename_map)
    return fan_out_join(
        ledger.withColumns(join_keys), retentions, list(join_keys)
    ).drop(*join_keys)


def build_join_keys(
    code_columns: Sequence[str], exact_columns: Sequence[str] = ()
) -> dict[str, Column]:
    """Build temporary join keys that match on right-trimmed codes without changing stored values."""
    trimmed_keys = {f"_match_{name}": F.rtrim(name) for name in code_columns}
    return trimmed_keys | {f"_match_{name}": F.col(name) for name in exact_columns}
