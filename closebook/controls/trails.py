"""Audit trails from parent to child records, including parents with no children."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import code
from closebook.operators.bitsets import BLOCK_COLUMN, intersect_bitsets, pack_bitsets
from closebook.operators.joins import skew_safe_join, skew_safe_left_join
from closebook.reports.rules import LINE_KEY, aggregate_allocations
from closebook.sources.extracts import Source, open_extracts


def origin_subcontracts(spark: SparkSession, source: Source) -> DataFrame:
    """List every consolidated contract with its subcontracts and addenda, if any."""
    tables = open_extracts(spark, source)
    origins = tables.contract_origins.select("origin_id", "vendor_name")
    subcontracts = tables.subcontracts.select(
        "origin_id",
        "subcontract_id",
        "contract_no",
        "contract_seq",
        code("vendor_tax_id"),
    )
    return skew_safe_left_join(origins.distinct(), subcontracts.distinct(), "origin_id")


def line_cost_centers(spark: SparkSession, source: Source) -> DataFrame:
    """List every statement line with its allocation totals per cost center, if any."""
    tables = open_extracts(spark, source)
    lines = tables.statement_lines.select(*LINE_KEY).distinct()
    totals = aggregate_allocations(tables.line_allocations, (*LINE_KEY, "cost_center"))
    return lines.join(totals, list(LINE_KEY), "left").fillna(
        0, ["allocations", "allocated_total"]
    )


def allocation_amount_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find statements whose allocations do not sum to their amount, in the statement currency.

    Only allocations with a non-null cost center and a matching statement line are included.
    """
    tables = open_extracts(spark, source)
    amounts = tables.statements.select("statement_id", "amount").dropna().distinct()
    assigned_allocations = tables.line_allocations.where(
        F.col("cost_center").isNotNull()
    )
    allocation_totals = (
        aggregate_allocations(assigned_allocations, LINE_KEY)
        .join(tables.statement_lines.select(*LINE_KEY).distinct(), list(LINE_KEY))
        .groupBy("statement_id")
        .agg(*[F.sum(name).alias(name) for name in ("allocations", "allocated_total")])
    )
    return (
        skew_safe_join(amounts, allocation_totals, "statement_id", "left")
        .fillna(0, ["allocations", "allocated_total"])
        .withColumn("difference", F.col("amount") - F.col("allocated_total"))
        .where(F.col("difference") != 0)
    )


def invoice_allocation_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each invoice through statements and lines to cost centers and report completeness."""
    tables = open_extracts(spark, source)
    invoiced_statements = (
        tables.statements.select("statement_id", "invoice_id").dropna().distinct()
    )
    allocations = tables.line_allocations.select(
        *LINE_KEY, code("cost_center")
    ).dropna()
    line_bitsets = pack_bitsets(
        tables.statement_lines, ["statement_id"], "line_id", "existing"
    )
    allocation_bitsets = pack_bitsets(
        allocations, ["statement_id", "cost_center"], "line_id", "charged"
    )
    blocks = line_bitsets.join(
        allocation_bitsets, ["statement_id", BLOCK_COLUMN], "left"
    )
    invoice_blocks = skew_safe_join(invoiced_statements, blocks, "statement_id")

    # For each invoice, the grouping sets yield one row per bitset block and one per cost center.
    is_block = F.col(BLOCK_COLUMN).isNotNull()
    line_stats = (
        invoice_blocks.groupingSets(
            [
                ("invoice_id", "statement_id", BLOCK_COLUMN),
                ("invoice_id", "cost_center"),
            ],
            *("invoice_id", "statement_id", BLOCK_COLUMN, "cost_center"),
        )
        .agg(
            F.bit_count(F.bit_or("existing")).alias("lines"),
            F.bit_count(F.bit_or(intersect_bitsets("existing", "charged"))).alias(
                "allocated"
            ),
        )
        .groupBy("invoice_id")
        .agg(
            F.sum(F.when(is_block, F.col("lines"))).alias("line_count"),
            F.sum(F.when(is_block, F.col("allocated"))).alias("allocated_lines"),
            F.count(F.when(F.col("allocated") > 0, F.col("cost_center"))).alias(
                "center_count"
            ),
        )
    )
    statement_counts = invoiced_statements.groupBy("invoice_id").agg(
        F.count("*").alias("statement_count")
    )
    trail_status = (
        F.when(F.col("statement_count") == 0, "no_statement")
        .when(F.col("line_count") == 0, "no_line")
        .when(F.col("allocated_lines") == 0, "no_allocation")
        .when(F.col("allocated_lines") < F.col("line_count"), "partial")
        .otherwise("complete")
    )
    return (
        tables.invoices.select("invoice_id")
        .distinct()
        .join(statement_counts, "invoice_id", "left")
        .join(line_stats, "invoice_id", "left")
        .fillna(0, ["statement_count", "line_count", "allocated_lines", "center_count"])
        .withColumn("trail", trail_status)
    )
