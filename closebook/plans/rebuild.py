"""Rebuild the ledger with one row per key and reconcile it to payables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import code
from closebook.functions.money import sum_money
from closebook.operators.joins import skew_safe_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports.rules import get_posting_documents
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.scratch import new_scratch_path
from closebook.sources.versioned import VersionedTable

_LEDGER_KEY = ("company_id", "project_code", "cost_item", "posting_period", "period")
_COMPANY_CODE_LENGTH = 4


def ledger_rebuild(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the ledger, write it partitioned by posting period, and return it.

    Codes are trimmed, company codes are zero-padded, and periods such as `2019-12` are normalized
    to `201912`. A missing company is filled in from the project if it has exactly one company.
    Rows that then share all five key columns, such as a row and its adjustment, are summed.

    `origin` is 'ledger', or 'unknown_project' if the project is missing from the project view. Each
    company and posting period with a nonzero difference between deduplicated payables and ledger
    cost gets a reconciliation row with origin 'payables', no project, and the difference in
    `unbooked_payables`. `booked_cost` sums to the source ledger total, and the two columns together
    sum to the payables total.
    """
    tables = open_extracts(spark, source)
    bookings = _clean_bookings(tables)
    consolidated = (
        bookings.groupBy(*_LEDGER_KEY, "origin")
        .agg(
            sum_money("booked_cost").alias("booked_cost"),
            F.count("*").alias("source_rows"),
        )
        .select(
            *_LEDGER_KEY,
            "booked_cost",
            F.lit(0).alias("unbooked_payables"),
            "source_rows",
            "origin"
        )
    )
    unbooked_payables = _compute_unbooked_payables(
        get_posting_documents(tables, params).distinct(), bookings
    )

    target = target or new_scratch_path(spark, "rebuilt-ledger")
    table = VersionedTable(spark, target, partition_by="posting_period")
    table.overwrite(
        consolidated.unionByName(unbooked_payables, allowMissingColumns=True)
    )
    return table.read()


def _clean_bookings(tables: Extracts) -> DataFrame:
    unique_company = F.when(
        F.min(_normalize_company_id()) == F.max(_normalize_company_id()),
        F.min(_normalize_company_id()),
    )
    projects = tables.projects.groupBy(code("project_code")).agg(
        unique_company.alias("owner"), F.lit("ledger").alias("origin")
    )
    normalized = tables.ledger.select(
        _normalize_company_id(),
        code("project_code"),
        code("cost_item"),
        _normalize_period("posting_period"),
        _normalize_period("period"),
        "booked_cost",
    )
    return (
        skew_safe_join(normalized, projects, "project_code", "left")
        .withColumn("company_id", F.coalesce("company_id", "owner"))
        .fillna({"origin": "unknown_project"})
    )


def _compute_unbooked_payables(payables: DataFrame, bookings: DataFrame) -> DataFrame:
    group_keys = ("company_id", "posting_period")
    posted = payables.select(
        _normalize_company_id(), _normalize_period("posting_period"), "doc_amount"
    )
    return (
        posted.union(bookings.select(*group_keys, -F.col("booked_cost")))
        .groupBy(*group_keys)
        .agg(sum_money("doc_amount").alias("unbooked_payables"))
        .where(F.col("unbooked_payables") != 0)
        .withColumns({"period": F.col("posting_period"), "booked_cost": F.lit(0)})
        .withColumns({"source_rows": F.lit(0), "origin": F.lit("payables")})
    )


def _normalize_company_id() -> Column:
    company = F.nullif(F.rtrim("company_id"), F.lit(""))
    length = F.greatest(F.length(company), F.lit(_COMPANY_CODE_LENGTH))
    return F.lpad(company, length, "0").alias("company_id")


def _normalize_period(column: str) -> Column:
    return F.regexp_replace(column, r"\A([0-9]{4})-([0-9]{2})\z", "$1$2").alias(column)
