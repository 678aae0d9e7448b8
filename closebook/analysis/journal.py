"""Journal entries for the closing month's accruals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.analysis.accruals import (
    STATEMENT_AMOUNT_COLUMNS,
    allocate_to_cost_centers,
)
from closebook.analysis.vendors import get_uninvoiced_accruals
from closebook.functions.money import round_to_whole_units
from closebook.params import DEFAULTS, CloseParams
from closebook.reports.accruals import prune_to_window
from closebook.reports.ledger import PROJECT_KEY
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.scratch import materialize

_ACCRUAL_GROUP_KEY = (*PROJECT_KEY, "vendor_tax_id", "invoice_period")


def accrual_journal(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Build journal entries for statements created in the closing month and invoiced after it.

    The 'accrual' entry debits cost centres and credits vendors in the closing month. The 'reversal'
    entry does the opposite in the invoice month. Each entry balances per project, in whole units.
    """
    is_accrual = F.col("entry") == "accrual"
    is_cost = F.col("account") == "cost"
    share = F.col("center_share")
    amount = F.col("amount")
    signed_share = F.when(is_accrual == is_cost, share).otherwise(-share)
    return (
        compute_provision_shares(open_extracts(spark, source), params)
        .withColumn("entry", F.explode(F.lit(["accrual", "reversal"])))
        .withColumn("account", F.explode(F.lit(["cost", "liability"])))
        .groupBy(
            *PROJECT_KEY,
            F.when(is_accrual, params.period)
            .otherwise(F.col("invoice_period"))
            .alias("period"),
            "entry",
            "account",
            F.when(is_cost, F.col("cost_center")).alias("cost_center"),
            F.when(~is_cost, F.col("vendor_tax_id")).alias("vendor_tax_id"),
        )
        .agg(round_to_whole_units(F.sum(signed_share)).alias("amount"))
        .where(amount != 0)
        .withColumn("debit", F.greatest(amount, F.lit(0)))
        .withColumn("credit", F.greatest(-amount, F.lit(0)))
        .drop("amount")
    )


def compute_provision_shares(tables: Extracts, params: CloseParams) -> DataFrame:
    """Compute each `center_share` of the closing month's statements invoiced in a later month.

    A statement stored under multiple projects, vendors or invoice months is accrued only once,
    under the key that sorts first.
    """
    params = params.closing_month_only()
    tables = prune_to_window(tables, params)
    uninvoiced = materialize(
        get_uninvoiced_accruals(
            tables,
            params,
            (*_ACCRUAL_GROUP_KEY, *STATEMENT_AMOUNT_COLUMNS, "cost_center"),
        ),
        "waiting-accruals",
    )
    statement_groups = uninvoiced.groupBy("statement_id").agg(
        F.min(F.struct(*_ACCRUAL_GROUP_KEY)).alias("owner")
    )
    shares = allocate_to_cost_centers(uninvoiced, tables.line_allocations).join(
        statement_groups, "statement_id"
    )
    return shares.select("statement_id", "owner.*", "cost_center", "center_share")
