"""Reconciliation of procurement invoices with accounts payable by folio, across all companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import normalize_folio
from closebook.functions.findings import presence_indicator
from closebook.functions.money import sum_converted, subtract_totals, sum_money
from closebook.functions.periods import is_period
from closebook.operators.joins import lookup_join, skew_safe_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.sources.extracts import Source, open_extracts


def invoice_ap_match(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Summarize invoices and payables per folio, flagging folios present on only one side."""
    tables = open_extracts(spark, source)
    invoices = rules.get_invoice_facts(tables).select("folio", "invoice_id").distinct()
    payables = rules.get_posting_documents(tables, params).distinct()
    invoice_count = F.count("invoice_id")
    document_count = F.count("doc_type")
    return (
        invoices.unionByName(payables, allowMissingColumns=True)
        .where(F.col("folio").isNotNull())
        .groupBy("folio")
        .agg(
            presence_indicator(
                invoice_only=invoice_count > 0, ap_only=document_count > 0
            ),
            invoice_count.alias("invoice_count"),
            document_count.alias("document_count"),
            sum_money("doc_amount").alias("posted_total"),
        )
    )


def statement_ap_amount_match(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    tolerance: int = 1,
) -> DataFrame:
    """Find folios whose posted and billed totals differ by more than `tolerance`."""
    tables = open_extracts(spark, source)
    billed_totals = (
        lookup_join(
            rules.get_statement_facts(tables),
            rules.get_invoice_facts(tables),
            "invoice_id",
            ["folio"],
        )
        .select("folio", "statement_id", "converted_amount")
        .distinct()
        .groupBy("folio")
        .agg(
            F.count_distinct("statement_id").alias("statement_count"),
            sum_converted("converted_amount").alias("billed"),
        )
    )
    posted_totals = (
        rules.get_posting_documents(tables, params)
        .distinct()
        .groupBy("folio")
        .agg(sum_converted("doc_amount").alias("posted"))
    )
    return (
        billed_totals.join(posted_totals, "folio")
        .withColumn("difference", subtract_totals(F.col("posted"), F.col("billed")))
        .where(F.abs("difference") > tolerance)
    )


def ap_posting_cutoff(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Find payables whose posting period and invoice date fall on opposite sides of the close."""
    tables = open_extracts(spark, source)
    # Add each side's candidate finding to the join key so the join only produces cutoff errors.
    invoice_finding = F.when(F.col("invoice_period") > params.period, "posted_early")
    payable_finding = F.when(F.col("posting_period") > params.period, "posted_late")
    invoices = (
        rules.get_invoice_facts(tables)
        .where(F.col("issued_at").isNotNull())
        .select("invoice_id", "folio", "invoice_period")
        .distinct()
        .withColumn("finding", invoice_finding.otherwise("posted_late"))
    )
    payables = (
        rules.get_posting_documents(tables, params)
        .where(is_period("posting_period"))
        .withColumn("finding", payable_finding.otherwise("posted_early"))
    )
    posting_columns = ("posting_period", "doc_amount")
    return lookup_join(
        invoices, payables, ["folio", "finding"], posting_columns
    ).select("invoice_id", "folio", "invoice_period", *posting_columns, "finding")


def folio_near_matches(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Suggest payables for unmatched invoices whose folio differs only in spaces or leading zeros.

    `is_unique` is true for one-to-one matches.
    """
    tables = open_extracts(spark, source)
    invoice_folios = rules.get_invoice_facts(tables).select(
        "folio", F.lit(True).alias("on_invoice")
    )
    payable_folios = rules.get_posting_documents(tables, params).select(
        "folio", F.lit(False)
    )
    unmatched = (
        invoice_folios.union(payable_folios)
        .where(F.col("folio").isNotNull())
        .groupBy("folio")
        .agg(
            F.bool_or("on_invoice").alias("invoiced"),
            F.bool_and("on_invoice").alias("unposted"),
        )
        .where(F.col("invoiced") == F.col("unposted"))
        .withColumn("loose", normalize_folio("folio"))
    )
    candidates = skew_safe_join(
        unmatched.where("invoiced").select("loose", "folio"),
        unmatched.where("NOT invoiced").select(
            "loose", F.col("folio").alias("ap_reference")
        ),
        "loose",
    )
    uniqueness_flags = unmatched.groupBy("loose").agg(
        (F.count("*") == 2).alias("is_unique")
    )
    return skew_safe_join(candidates, uniqueness_flags, "loose").drop("loose")


def repeated_ap_postings(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Find invoices posted in multiple periods, with the initial and subsequent amounts.

    A later posting is either a correction to a closed period or a duplicate. Documents with a
    malformed posting period are ignored.
    """
    first_period_amount = F.min_by("posted", "posting_period")
    return (
        rules.get_posting_documents(open_extracts(spark, source), params)
        .where(F.col("folio").isNotNull() & is_period("posting_period"))
        .distinct()
        .groupBy("folio", "posting_period")
        .agg(sum_money("doc_amount").alias("posted"))
        .groupBy("folio")
        .agg(
            F.count("*").alias("month_count"),
            F.min("posting_period").alias("first_period"),
            F.max("posting_period").alias("last_period"),
            first_period_amount.alias("posted_first"),
            (F.sum("posted") - first_period_amount).alias("posted_later"),
        )
        .where(F.col("month_count") > 1)
    )
