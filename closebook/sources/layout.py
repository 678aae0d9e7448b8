"""Clustering of extracts to enable data skipping during a close."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from closebook.sources.extracts import Extracts, Source, open_extracts, table_path
from closebook.sources.schemas import SCHEMAS

# The column that a monthly close filters on in each large table.
SORT_COLUMNS = {
    "statements": "created_at",
    "statement_lines": "statement_id",
    "line_allocations": "statement_id",
    "status_history": "statement_id",
    "invoices": "invoice_id",
    "ledger": "posting_period",
}


def cluster_extracts(spark: SparkSession, source: Source, output_dir: str) -> Extracts:
    """Copy the close tables and valid optional tables to a new directory, sorting the large ones.

    Parquet statistics then let a close skip other months, and each statement's rows are co-located
    for partial aggregation before a shuffle. Worthwhile for unsorted extracts that are reused.
    """
    tables = open_extracts(spark, source)
    tables.check()
    for table, schema in SCHEMAS.items():
        if tables.faults(table):
            continue
        df = tables[table]
        if table in SORT_COLUMNS:
            # The hash lets rows with a skewed sort key spread across several files.
            df = df.orderBy(SORT_COLUMNS[table], F.hash(*schema.names))
        df.write.parquet(table_path(output_dir, table))
    return Extracts.from_folder(spark, output_dir)
