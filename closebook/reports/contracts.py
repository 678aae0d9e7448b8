"""Enrich subcontracts with their project, company, buyer and vendor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.codes import label_in
from closebook.operators.joins import lookup_join, skew_safe_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.sources.extracts import Extracts, Source, open_extracts

CONTEXT_COLUMNS = (
    "subcontract_id",
    "contract_no",
    "company_id",
    "project_code",
    "project_name",
    "legal_name",
    "vendor_tax_id",
    "vendor_name",
)


def contract_context(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """List the reporting companies' subcontracts with their buyer, project, company and vendor.

    Subcontracts with no match in one of these lookups are dropped. Multiple matches, such as a
    project stored under two names, produce one row per combination.
    """
    subcontracts = get_reporting_subcontracts(
        open_extracts(spark, source), params, CONTEXT_COLUMNS
    )
    return subcontracts.select(*CONTEXT_COLUMNS).distinct()


def get_reporting_subcontracts(
    tables: Extracts,
    params: CloseParams,
    columns: Sequence[str],
    legal_name: str | None = None,
) -> DataFrame:
    """Return subcontracts with a matching org unit, reporting company project, origin and buyer.

    The result includes the subcontract attributes and any requested `columns` from the lookup
    tables. Buyers are filtered by `legal_name` if given. Subcontracts are not deduplicated.
    """
    buyers = rules.get_buyers(tables)
    if legal_name is not None:
        buyers = buyers.where(label_in("legal_name", [legal_name]))
    subcontracts = lookup_join(
        rules.get_subcontract_facts(tables),
        rules.get_buying_units(tables),
        "org_id",
        ["project_code"],
    )
    subcontracts = lookup_join(
        subcontracts,
        rules.get_reporting_projects(tables, params),
        "project_code",
        columns,
    )
    subcontracts = _join_name_lookup(subcontracts, buyers, "buyer_tax_id", columns)
    return _join_name_lookup(
        subcontracts, tables.contract_origins, "origin_id", columns
    )


def _join_name_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, columns: Sequence[str]
) -> DataFrame:
    """Join `df` to `lookup`; if no non-key column is requested, semi join to skip deduplication."""
    if set(lookup.columns).intersection(columns) - {join_key}:
        return lookup_join(df, lookup, join_key, columns)
    return skew_safe_join(df, lookup.select(join_key), join_key, "left_semi")
