"""Checks for records that the reports silently exclude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import code, code_in
from closebook.functions.findings import true_condition_names, presence_indicator
from closebook.functions.money import MONEY_TOTAL_TYPE, sum_converted, sum_money
from closebook.functions.periods import in_periods
from closebook.operators.joins import anti_join, mark_matches, skew_safe_join
from closebook.operators.latest import get_latest_rows
from closebook.params import CLOSED_SUBCONTRACT, DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.reports.accruals import (
    accrual_amounts,
    get_eligible_invoices,
    get_eligible_payables,
)
from closebook.reports.contracts import get_reporting_subcontracts
from closebook.reports.ledger import COST_ITEM_KEY, PROJECT_KEY
from closebook.reports.retentions import open_retentions
from closebook.sources.extracts import Extracts, Source, open_extracts


def accrual_exclusion_reasons(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Label each statement as accrued or with the first accrual rule it fails.

    A statement with multiple rows takes the outcome of the row that passes the most rules before
    its first failure.
    """
    created_period = F.col("created_period")
    rule_conditions = {
        "window": in_periods("created_at", params.period_from, params.period_to),
        "vat": F.col("with_vat") == params.with_vat,
        "status": F.col("has_status"),
        "history": F.col("has_history"),
        "contract": F.col("has_contract"),
        "allocation": F.col("has_allocation"),
        "invoice": F.col("is_posted").isNotNull(),
        "ap_document": F.col("is_posted"),
        "invoice_month": (F.col("first_period") != created_period)
        | (F.col("last_period") != created_period),
    }
    first_failure = F.array_position(
        F.array(
            *[condition.eqNullSafe(True) for condition in rule_conditions.values()],
            F.lit(False)
        ),
        False,
    )
    outcome = F.element_at(
        F.lit([*rule_conditions, "accrued"]), F.max(first_failure).cast("int")
    )
    rule_inputs = _build_accrual_rule_inputs(open_extracts(spark, source), params)
    return rule_inputs.groupBy("statement_id").agg(outcome.alias("outcome"))


def _build_accrual_rule_inputs(tables: Extracts, params: CloseParams) -> DataFrame:
    """Enrich statement rows with the columns the accrual rules need, preserving the row count."""
    statements = rules.get_statement_facts(tables)
    for flag_column, lookup_df, join_key in (
        (
            "has_status",
            rules.get_statuses_by_label(tables, params.accrual_statuses),
            "status_id",
        ),
        ("has_history", tables.status_history, rules.LOGGED_STATUS_KEY),
        (
            "has_allocation",
            rules.get_charged_cost_centers(tables, params),
            "statement_id",
        ),
    ):
        statements = mark_matches(statements, lookup_df, join_key, flag_column)
    subcontracts = get_reporting_subcontracts(tables, params, [], params.legal_name)
    statements = mark_matches(
        statements, subcontracts, "subcontract_id", "has_contract"
    )

    payables = get_eligible_payables(tables, params)
    posted_period = F.when(F.col("is_posted"), F.col("invoice_period"))
    invoices = (
        mark_matches(
            get_eligible_invoices(tables, params), payables, "folio", "is_posted"
        )
        .groupBy("invoice_id")
        .agg(
            F.min(posted_period).alias("first_period"),
            F.max(posted_period).alias("last_period"),
            F.bool_or("is_posted").alias("is_posted"),
        )
    )
    return skew_safe_join(statements, invoices, "invoice_id", "left")


def status_history_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find statements that cannot accrue because their current status is not in the history.

    Each result row includes the latest logged status, if any.
    """
    tables = open_extracts(spark, source)
    current_statuses = tables.statements.select(*rules.LOGGED_STATUS_KEY).dropna()
    unlogged = anti_join(
        current_statuses, tables.status_history, rules.LOGGED_STATUS_KEY
    ).distinct()
    latest_history = get_latest_rows(
        rules.filter_complete_history(tables.status_history),
        ["statement_id"],
        "changed_at",
    ).withColumnsRenamed(
        {"status_id": "last_status_id", "changed_at": "last_changed_at"}
    )
    return unlogged.join(latest_history, "statement_id", "left")


def retention_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """Flag retentions that were over-returned, outlive their subcontract or escape the report.

    A missing amount counts as 0 here, whereas the report drops the subcontract.
    """
    tables = open_extracts(spark, source)
    retained = F.col("retained_net")
    returned = F.col("returned_net")
    balance = F.coalesce(retained, F.lit(0)) - F.coalesce(returned, F.lit(0))
    findings = true_condition_names(
        {
            "over_returned": balance < 0,
            "closed_with_balance": (balance > 0) & F.col("is_closed"),
            "hidden_by_null": retained.isNull() | returned.isNull(),
            "hidden_by_rate": F.coalesce("fx_rate", F.lit(0)) == 0,
        }
    )
    closed_statuses = rules.get_statuses_by_label(tables, [CLOSED_SUBCONTRACT])
    return (
        mark_matches(
            tables.subcontracts.where(balance != 0),
            closed_statuses,
            "status_id",
            "is_closed",
        )
        .select(
            "subcontract_id",
            F.explode(findings).alias("finding"),
            balance.cast(MONEY_TOTAL_TYPE).alias("net_balance"),
        )
        .distinct()
    )


def ledger_accrual_gaps(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Reconcile the closing month's accruals with the ledger, per project and cost item.

    The ledger report includes only the keys whose `side` is 'both'.
    """
    tables = open_extracts(spark, source)
    accruals = accrual_amounts(spark, tables, params.closing_month_only())
    ledger_entries = tables.ledger.where(
        (F.col("posting_period") == params.period)
        & code_in("company_id", params.companies)
    ).select(*map(code, COST_ITEM_KEY), "posting_period", "booked_cost")
    accrual_count = F.count("created_period")
    ledger_count = F.count("posting_period")
    return (
        accruals.unionByName(ledger_entries, allowMissingColumns=True)
        .groupBy(*COST_ITEM_KEY)
        .agg(
            presence_indicator(
                accrual_only=accrual_count > 0, ledger_only=ledger_count > 0
            ),
            accrual_count.alias("accrual_rows"),
            ledger_count.alias("ledger_rows"),
            sum_converted("converted_amount").alias("accrual_total"),
            sum_money("booked_cost").alias("booked_total"),
        )
    )


def ledger_retention_gaps(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Find project periods with open retentions but no matching ledger row."""
    tables = open_extracts(spark, source)
    join_keys = (*PROJECT_KEY, "period")
    retention_totals = (
        open_retentions(spark, tables, params)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("retention_rows"),
            sum_converted(rules.retention_balance()).alias("balance"),
        )
    )
    ledger_periods = tables.ledger.select(*map(code, PROJECT_KEY), "period").distinct()
    gaps = retention_totals.join(ledger_periods, list(join_keys), "left_anti")
    return mark_matches(gaps, ledger_periods, PROJECT_KEY, "project_in_ledger")
