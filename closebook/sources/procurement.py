"""Conversion of raw procurement database tables to the schemas that jobs read.

The database stores buying units and legal entities separately, and dates may be year/month/day
strings.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.periods import day_of, parse_timestamp_strict
from closebook.operators.joins import skew_safe_join
from closebook.reports import rules
from closebook.sources.extracts import Extracts, conform_to_schema, table_path
from closebook.sources.schemas import ID, SCHEMAS, TIME


def load_procurement(
    units: DataFrame,
    legal_entities: DataFrame,
    other_tables: Mapping[str, DataFrame],
    output_dir: str,
) -> Extracts:
    """Build `org_units` and write it, along with `other_tables`, to a new directory.

    `units` has `org_id`, `project_code` and optionally `parent_org_id`; `legal_entities` has
    `tax_id` and `legal_name`. Timestamps may be typed or strings. All schemas are validated before
    anything is written, and an unparseable date string fails the load.
    """
    tables = {"org_units": merge_org_units(units, legal_entities), **other_tables}
    tables = {
        table: conform_to_schema(table, _cast_timestamps(table, df))
        for table, df in tables.items()
    }
    for table, df in tables.items():
        df.write.parquet(table_path(output_dir, table))
    return Extracts.from_folder(units.sparkSession, output_dir)


def merge_org_units(units: DataFrame, legal_entities: DataFrame) -> DataFrame:
    """Union both inputs as `org_units`. No join is needed: subcontracts look them up separately."""
    org_units = units.unionByName(legal_entities, allowMissingColumns=True)
    if "parent_org_id" in org_units.columns:
        return org_units
    return org_units.withColumn("parent_org_id", F.lit(None).cast(ID))


def get_loaded_statement_links(tables: Extracts) -> DataFrame:
    """Return each statement's dates, project and buyer, to reconcile a load with its source."""
    issued_date = day_of("issued_at").alias("issued_date")
    subcontracts = rules.get_subcontract_facts(tables)
    lookups = {
        "invoice_id": tables.invoices.select("invoice_id", issued_date),
        "subcontract_id": subcontracts.select(
            "subcontract_id", "org_id", "buyer_tax_id"
        ),
        "org_id": rules.get_buying_units(tables),
        "buyer_tax_id": rules.get_buyers(tables),
    }
    df = rules.get_statement_facts(tables)
    for join_key, lookup_df in lookups.items():
        df = skew_safe_join(df, lookup_df.distinct(), join_key, "left")
    date_cols = ("created_date", "approved_date", "issued_date")
    return df.select(
        "statement_id", *date_cols, "project_code", "legal_name"
    ).distinct()


def _cast_timestamps(table: str, df: DataFrame) -> DataFrame:
    timestamp_cols = {field.name for field in SCHEMAS[table] if field.dataType == TIME}
    return df.withColumns(
        {
            name: (
                parse_timestamp_strict(name)
                if dtype == "string"
                else F.col(name).cast(TIME)
            )
            for name, dtype in df.dtypes
            if name in timestamp_cols
        }
    )
