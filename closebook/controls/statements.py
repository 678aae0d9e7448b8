"""Checks for invalid statements, duplicate billing and outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.findings import true_condition_names
from closebook.functions.money import CONVERTED_TOTAL_TYPE
from closebook.operators.joins import mark_matches, skew_safe_join
from closebook.operators.ordering import (
    exact_quantiles,
    with_adjacent_values,
    with_previous,
)
from closebook.reports.rules import get_statement_facts
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.quarantine import QuarantineOutput
from closebook.sources.scratch import materialize, new_scratch_path


def statement_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine statements that would be dropped from the reports or distort them.

    Every row is written to the `QuarantineOutput` at `target`, either accepted or quarantined with
    its failure reasons. Returns the invalid row count per statement and reason.
    """
    tables = open_extracts(spark, source)
    tables.check("statements", "subcontracts", "statuses")
    output = QuarantineOutput(
        spark, target or new_scratch_path(spark, "statement-validation")
    )
    output.save(
        with_validation_errors(tables),
        faulty=F.size("reasons") > 0,
        evidence=["reasons"],
    )
    return (
        output.quarantined()
        .select("statement_id", F.explode("reasons").alias("reason"))
        .groupBy("statement_id", "reason")
        .agg(F.count("*").alias("bad_rows"))
    )


def with_validation_errors(tables: Extracts) -> DataFrame:
    """Return every source statement row with a `reasons` array of its validation errors."""
    statements = tables.statements
    conflicts = (
        statements.distinct().groupBy("statement_id").count().where(F.col("count") > 1)
    )
    flagged = mark_matches(statements, tables.statuses, "status_id", "has_status")
    flagged = mark_matches(
        flagged, tables.subcontracts, "subcontract_id", "has_subcontract"
    )
    flagged = mark_matches(flagged, conflicts, "statement_id", "has_conflict")
    reasons = true_condition_names(
        {
            "no_created_at": F.col("created_at").isNull(),
            "no_amount": F.col("amount").isNull(),
            "bad_rate": F.coalesce("fx_rate", F.lit(0)) <= 0,
            "bad_vat": F.col("with_vat").isNull() | ~F.col("with_vat").isin(0, 1),
            "approved_before_created": F.col("approved_at") < F.col("created_at"),
            "unknown_status": ~F.col("has_status"),
            "unknown_subcontract": ~F.col("has_subcontract"),
            "conflicting_rows": F.col("has_conflict"),
        }
    )
    return flagged.select(*statements.columns, reasons.alias("reasons"))


def duplicate_billing(
    spark: SparkSession, source: Source, within_days: int = 7
) -> DataFrame:
    """Find statements with the same subcontract and amount, at most `within_days` days apart.

    Each statement is compared by calendar date with the previous one in its group.
    """
    group_keys = ("subcontract_id", "amount")
    statements = (
        open_extracts(spark, source)
        .statements.where(
            "subcontract_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0"
        )
        .groupBy("statement_id", *group_keys)
        .agg(F.min("created_at").alias("created_at"))
    )
    return (
        with_previous(
            statements, group_keys, ["created_at", "statement_id"], "previous"
        )
        .select(
            "statement_id",
            *group_keys,
            F.col("previous.statement_id").alias("previous_statement_id"),
            F.datediff("created_at", "previous.created_at").alias("days_apart"),
        )
        .where(F.col("days_apart") <= within_days)
    )


def statement_amount_outliers(
    spark: SparkSession,
    source: Source,
    median_multiplier: int = 10,
    min_statements: int = 5,
) -> DataFrame:
    """Flag statements far above the exact median of their subcontract, in home currency.

    Outliers suggest a data entry or FX rate error. Subcontracts with fewer than `min_statements`
    statements are skipped.
    """
    columns = ("statement_id", "subcontract_id", "converted_amount")
    statements = (
        get_statement_facts(open_extracts(spark, source))
        .where(F.col("subcontract_id").isNotNull() & (F.col("converted_amount") > 0))
        .select(*columns)
        .distinct()
    )
    quantiles = {"median_amount": Fraction(1, 2)}
    medians = exact_quantiles(
        statements,
        ["subcontract_id"],
        "converted_amount",
        quantiles,
        count="entry_count",
    ).where(F.col("entry_count") >= min_statements)
    return (
        skew_safe_join(statements, medians, "subcontract_id")
        .where(F.col("converted_amount") > F.col("median_amount") * median_multiplier)
        .select(*columns, "median_amount", "entry_count")
    )


def fx_rate_exceptions(
    spark: SparkSession, source: Source, max_ratio: int = 2
) -> DataFrame:
    """Find statements whose FX rate differs from the contract rate by a factor above `max_ratio`.

    Such a rate belongs to another currency or is invalid. `misstatement` is the resulting error in
    home currency. If a subcontract has several rates, the nearest by ratio is used, with ties going
    to the lower rate. Statements with a null rate are also returned, with the lowest contract rate
    and a null misstatement.
    """
    tables = open_extracts(spark, source)
    rate = F.col("fx_rate")
    contract_rate = F.col("contract_rate")
    join_key = F.struct("subcontract_id", "fx_rate").alias("used")
    is_outlier = (
        rate.isNull()
        | (rate > contract_rate * max_ratio)
        | (rate * max_ratio < contract_rate)
    )
    outlier_rates = _nearest_contract_rates(tables).where(
        contract_rate.isNotNull() & is_outlier
    )
    return (
        skew_safe_join(
            tables.statements.select("*", join_key),
            outlier_rates.select(join_key, contract_rate),
            "used",
        )
        .select(
            "statement_id",
            "subcontract_id",
            "fx_rate",
            "contract_rate",
            (F.col("amount") * (rate - contract_rate))
            .cast(CONVERTED_TOTAL_TYPE)
            .alias("misstatement"),
        )
        .distinct()
    )


def _nearest_contract_rates(tables: Extracts) -> DataFrame:
    """Return statement rates not found on their subcontract, with the nearest `contract_rate`."""
    rate = F.col("fx_rate")
    lower = F.col("agreed_before")
    upper = F.col("agreed_after")
    rates = (
        tables.subcontracts.where(rate > 0)
        .select("subcontract_id", rate, rate.alias("agreed"))
        .union(tables.statements.select("subcontract_id", rate, F.lit(None)))
        .where(F.col("subcontract_id").isNotNull())
        .groupBy("subcontract_id", "fx_rate")
        .agg(F.max("agreed").alias("agreed"))
    )
    rates = materialize(rates, "rates")
    nearest_rate = F.when(
        lower.isNull() | (rate * rate > lower * upper), upper
    ).otherwise(lower)
    return (
        with_adjacent_values(rates, ["subcontract_id"], ["fx_rate"], ["agreed"])
        .where(F.col("agreed").isNull())
        .select("subcontract_id", "fx_rate", nearest_rate.alias("contract_rate"))
    )
