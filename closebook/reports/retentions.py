"""Retention reports: subcontracts whose withheld guarantee differs from the amount returned.

Amounts are the subcontract's stored totals, converted at its own exchange rate. They are not
balances as of the cutoff: statements only determine which subcontracts and months are listed.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.periods import on_or_before, period_of
from closebook.operators.joins import lookup_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.reports.contracts import get_reporting_subcontracts
from closebook.sources.extracts import Extracts, Source, open_extracts

ACTIVE_PROJECT = 1

RETENTION_COLUMNS = (
    "legal_name",
    "project_code",
    "company_id",
    "contract_no",
    "vendor_tax_id",
    "vendor_name",
    "contract_name",
    "contract_seq",
    "contract_status",
    "retained_amount",
    "returned_amount",
    "period",
)


def open_retentions(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """List subcontracts with an open retention, once per month with a qualifying statement.

    Negative balances count as open. Rows with a null amount or a null or zero rate are excluded.
    """
    return build_retention_rows(open_extracts(spark, source), params, RETENTION_COLUMNS)


def retentions_by_project_status(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Filter open retentions by project status, defaulting to active projects."""
    if params.project_status is None:
        params = replace(params, project_status=ACTIVE_PROJECT)
    return open_retentions(spark, source, params)


def build_retention_rows(
    tables: Extracts, params: CloseParams, columns: Sequence[str]
) -> DataFrame:
    """Return distinct values of `columns` (subcontract attributes or `period`) for open retentions.

    Statements are deduplicated by subcontract and month before joining the wide subcontract rows.
    """
    subcontracts = get_unsettled_subcontracts(tables, params, columns)
    retentions = lookup_join(
        subcontracts,
        get_qualifying_statements(tables, params),
        "subcontract_id",
        columns,
    )
    return retentions.select(*columns).distinct()


def get_unsettled_subcontracts(
    tables: Extracts, params: CloseParams, columns: Sequence[str]
) -> DataFrame:
    """Return reporting subcontracts with any known status and a nonzero converted `balance`."""
    if params.project_status is not None:
        filtered_projects = tables.projects.where(
            F.col("project_status") == params.project_status
        )
        tables = tables.replace(projects=filtered_projects)
    unsettled = (
        get_reporting_subcontracts(tables, params, columns)
        .withColumn("balance", rules.retention_balance())
        .where(F.col("balance") != 0)
    )
    return lookup_join(
        unsettled, rules.get_contract_statuses(tables), "contract_status_id", columns
    )


def get_qualifying_statements(tables: Extracts, params: CloseParams) -> DataFrame:
    """Return statements in a retention status created by the cutoff, with their `period`."""
    statuses = rules.get_statuses_by_label(tables, params.retention_statuses)
    return (
        tables.statements.where(on_or_before("created_at", params.cutoff))
        .join(statuses, "status_id", "left_semi")
        .select(
            "subcontract_id",
            "statement_id",
            "created_at",
            period_of("created_at").alias("period"),
        )
    )
