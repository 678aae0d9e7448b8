"""Integrity checks for the source tables' undeclared primary and foreign keys."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.schemas import SCHEMAS, TEXT

ASSUMED_KEYS = {
    "statements": ("statement_id",),
    "statement_lines": ("statement_id", "line_id"),
    "invoices": ("invoice_id",),
    "subcontracts": ("subcontract_id",),
    "contract_origins": ("origin_id",),
    "org_units": ("org_id",),
    "statuses": ("status_id",),
    "projects": ("project_code",),
    "ledger": ("company_id", "project_code", "cost_item", "posting_period"),
}


class ForeignKey(NamedTuple):
    """Columns of a child table that should reference a row of a parent table."""

    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] | None = None


FOREIGN_KEYS = (
    ForeignKey("statements", ("subcontract_id",), "subcontracts"),
    ForeignKey("statements", ("status_id",), "statuses"),
    ForeignKey("statements", ("invoice_id",), "invoices"),
    ForeignKey("statement_lines", ("statement_id",), "statements"),
    ForeignKey("status_history", ("statement_id",), "statements"),
    ForeignKey("line_allocations", ("statement_id", "line_id"), "statement_lines"),
    ForeignKey("subcontracts", ("origin_id",), "contract_origins"),
    ForeignKey("subcontracts", ("status_id",), "statuses"),
    ForeignKey("subcontracts", ("org_id",), "org_units"),
    ForeignKey("subcontracts", ("buyer_tax_id",), "org_units", ("tax_id",)),
    ForeignKey("org_units", ("project_code",), "projects"),
    ForeignKey("ledger", ("project_code",), "projects"),
)


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows and duplicate, conflicting and null keys in each table.

    A key with conflicting rows causes join fan-out in the reports.
    """
    tables = open_extracts(spark, source)
    return reduce(
        DataFrame.union, [_audit_key(tables, table) for table in ASSUMED_KEYS]
    )


def broken_links(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values for each foreign key that the reports join on.

    The child and parent sides of all foreign keys share one aggregation, so each table is read once.
    """
    tables = open_extracts(spark, source)
    table_names = dict.fromkeys(
        table for fk in FOREIGN_KEYS for table in (fk.child, fk.parent)
    )
    value_counts = (
        reduce(
            DataFrame.union,
            [_foreign_key_values(tables, table) for table in table_names],
        )
        .groupBy("link", "value")
        .agg(
            F.count_if("is_child").alias("rows"),
            F.bool_and("is_child").alias("lacks_parent"),
        )
    )
    all_fk_indexes = spark.range(len(FOREIGN_KEYS), numPartitions=1).toDF("link")
    fk_index = F.col("link").cast("int")
    is_orphan = F.col("value").isNotNull() & F.col("lacks_parent")
    return (
        value_counts.unionByName(all_fk_indexes, allowMissingColumns=True)
        .groupBy(
            F.get(F.lit([fk.child for fk in FOREIGN_KEYS]), fk_index).alias(
                "child_table"
            ),
            F.get(F.lit([fk.columns[-1] for fk in FOREIGN_KEYS]), fk_index).alias(
                "child_column"
            ),
        )
        .agg(
            _count_rows_where(F.lit(True)).alias("child_rows"),
            _count_rows_where(F.col("value").isNull()).alias("null_rows"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _audit_key(tables: Extracts, table: str) -> DataFrame:
    df = tables[table]
    key_columns = ASSUMED_KEYS[table]
    key_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key_columns))
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(
            [_normalize_key_column(table, name).alias(name) for name in key_columns]
        )
        .agg(F.sum("_copies").alias("rows"), F.count("*").alias("variants"))
        .agg(
            F.lit(table).alias("table_name"),
            _count_rows_where(F.lit(True)).alias("row_count"),
            F.coalesce(F.sum("variants"), F.lit(0)).alias("distinct_rows"),
            _count_rows_where(~key_not_null).alias("null_key_rows"),
            F.count_if(key_not_null).alias("key_count"),
            F.count_if(key_not_null & (F.col("variants") > 1)).alias(
                "conflicting_keys"
            ),
            F.coalesce(F.max(F.when(key_not_null, F.col("rows"))), F.lit(0)).alias(
                "max_key_rows"
            ),
        )
    )


def _foreign_key_values(tables: Extracts, table: str) -> DataFrame:
    """Explode each row of `table` into one row per foreign key it is the child or parent of."""
    key_structs = []
    for fk_index, fk in enumerate(FOREIGN_KEYS):
        if table in (fk.child, fk.parent):
            is_child = table == fk.child
            columns = fk.columns if is_child else fk.parent_columns or fk.columns
            key_parts = [
                part
                for name in columns
                for part in (_normalize_key_column(table, name), F.lit("/"))
            ]
            key_structs.append(
                F.struct(F.lit(fk_index), F.concat(*key_parts), F.lit(is_child))
            )
    return (
        tables[table]
        .select(F.inline(F.array(*key_structs)))
        .toDF("link", "value", "is_child")
    )


def _normalize_key_column(table: str, name: str) -> Column:
    return F.rtrim(name) if SCHEMAS[table][name].dataType == TEXT else F.col(name)


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
