"""Retention metrics that count each subcontract once, rather than once per month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.money import (
    CONVERTED_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    sum_converted,
    sum_money,
)
from closebook.functions.periods import day_of, on_or_before
from closebook.operators.joins import skew_safe_join
from closebook.operators.latest import get_latest_rows
from closebook.operators.subtrees import compute_subtree_totals
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.reports.ledger import PROJECT_KEY
from closebook.reports.retentions import (
    get_qualifying_statements,
    build_retention_rows,
    get_unsettled_subcontracts,
)
from closebook.sources.extracts import Source, open_extracts


def retention_balances(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Sum open retentions per project."""
    columns = (*PROJECT_KEY, "subcontract_id", "retained_amount", "returned_amount")
    retentions = build_retention_rows(open_extracts(spark, source), params, columns)
    return retentions.groupBy(*PROJECT_KEY).agg(
        F.count_distinct("subcontract_id").alias("subcontract_count"),
        sum_converted("retained_amount").alias("retained_total"),
        sum_converted("returned_amount").alias("returned_total"),
        sum_converted(rules.retention_balance()).alias("balance"),
    )


def retention_aging(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Age open retentions by each subcontract's latest statement to find those due for release."""
    tables = open_extracts(spark, source)
    columns = ("subcontract_id", *PROJECT_KEY, "balance")
    balances = (
        get_unsettled_subcontracts(tables, params, columns).select(*columns).distinct()
    )
    activity = (
        get_qualifying_statements(tables, params)
        .groupBy("subcontract_id")
        .agg(
            F.count_distinct("statement_id").alias("statement_count"),
            F.min(day_of("created_at")).alias("first_date"),
            F.max(day_of("created_at")).alias("last_date"),
        )
    )
    idle_days = F.datediff(F.lit(params.cutoff), "last_date")
    age_band = (
        F.when(idle_days <= 90, "0-90")
        .when(idle_days <= 180, "91-180")
        .when(idle_days <= 365, "181-365")
        .otherwise("over 365")
    )
    return skew_safe_join(balances, activity, "subcontract_id").withColumns(
        {
            "balance": F.col("balance").cast(CONVERTED_TOTAL_TYPE),
            "idle_days": idle_days,
            "age_band": age_band,
        }
    )


def retention_share_of_billing(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Compute each subcontract's ratio of retained to billed amounts, in the contract currency.

    An unusual ratio indicates a missing or excessive guarantee. No company or date filter applies.
    """
    tables = open_extracts(spark, source)
    statuses = rules.get_statuses_by_label(tables, params.retention_statuses)
    billing = (
        tables.statements.join(statuses, "status_id", "left_semi")
        .select("subcontract_id", "statement_id", "amount")
        .distinct()
        .groupBy("subcontract_id")
        .agg(
            F.count_distinct("statement_id").alias("statement_count"),
            sum_money("amount").alias("billed"),
        )
    )
    retentions = tables.subcontracts.select("subcontract_id", "retained_net").distinct()
    retained_share = F.col("retained_net").cast("double") / F.col("billed").cast(
        "double"
    )
    return skew_safe_join(retentions, billing, "subcontract_id", "left").withColumns(
        {
            "statement_count": F.coalesce("statement_count", F.lit(0)),
            "billed": F.coalesce("billed", F.lit(0)),
            "retained_share": F.when(F.col("billed") > 0, retained_share),
        }
    )


def retention_revaluation(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Revalue open retentions from the contract FX rate to the latest statement's FX rate.

    Considers all statements created by the cutoff that have a positive rate, regardless of status.
    """
    tables = open_extracts(spark, source)
    columns = ("subcontract_id", "retained_net", "returned_net", "contract_rate")
    net_balance = (F.col("retained_net") - F.col("returned_net")).alias("net_balance")
    balances = (
        build_retention_rows(tables, params, columns)
        .select("subcontract_id", net_balance, "contract_rate")
        .distinct()
    )
    rates = tables.statements.where(
        on_or_before("created_at", params.cutoff) & (F.col("fx_rate") > 0)
    ).select("subcontract_id", "created_at", "fx_rate")
    latest_rates = get_latest_rows(rates, ["subcontract_id"], "created_at")

    closing_rate = F.coalesce("fx_rate", "contract_rate")
    revalued_balance = F.col("net_balance") * closing_rate
    booked_balance = F.col("net_balance") * F.col("contract_rate")
    return skew_safe_join(balances, latest_rates, "subcontract_id", "left").select(
        "subcontract_id",
        F.col("net_balance").cast(MONEY_TOTAL_TYPE),
        "contract_rate",
        closing_rate.alias("closing_rate"),
        revalued_balance.cast(CONVERTED_TOTAL_TYPE).alias("revalued_balance"),
        (revalued_balance - booked_balance)
        .cast(CONVERTED_TOTAL_TYPE)
        .alias("fx_difference"),
    )


def org_tree_retentions(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up retention balances in the buyer's org hierarchy, from units to zones to entities.

    Each node is counted once per ancestor, even if the hierarchy has cycles or multiple paths.
    """
    tables = open_extracts(spark, source)
    node_balances = (
        rules.get_subcontract_facts(tables)
        .select("subcontract_id", "org_id", rules.retention_balance().alias("balance"))
        .where(F.col("balance") != 0)
        .distinct()
        .groupBy(F.col("org_id").alias("node"))
        .agg(F.count("*").alias("items"), F.sum("balance").alias("balance"))
    )
    edges = tables.org_units.where(F.col("org_id").isNotNull()).select(
        "org_id", "parent_org_id"
    )
    nodes = edges.selectExpr("org_id AS node", "1L AS nodes").distinct()
    return compute_subtree_totals(
        nodes.join(node_balances, "node", "left").fillna(0), edges
    ).select(
        F.col("node").alias("org_id"),
        F.col("nodes").alias("node_count"),
        F.col("items").alias("item_count"),
        F.col("balance").cast(CONVERTED_TOTAL_TYPE).alias("balance_total"),
    )
