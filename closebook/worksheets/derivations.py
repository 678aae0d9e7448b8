"""Worksheets that show the reports' derived columns alongside their inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import payable_folio, withholds_vat
from closebook.reports import rules
from closebook.sources.extracts import Source, open_extracts


def statement_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each statement's creation and approval dates."""
    statements = rules.get_statement_facts(open_extracts(spark, source))
    return statements.select(
        "statement_id", "created_at", "created_date", "approved_date"
    )


def creation_day_stamps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each statement's creation date as a `yyyyMMdd` string."""
    statements = open_extracts(spark, source).statements
    return statements.select(
        "statement_id", _format_date_key("created_at").alias("created_day")
    )


def creation_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the accounting period in which each statement was created."""
    statements = rules.get_statement_facts(open_extracts(spark, source))
    return statements.select("statement_id", "created_at", "created_period")


def creation_years_and_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return each statement's creation year and month, and the `yyyyMM` period they form."""
    year = F.date_format("created_at", "yyyy")
    month = F.date_format("created_at", "MM")
    return open_extracts(spark, source).statements.select(
        "statement_id",
        year.alias("created_year"),
        month.alias("created_month"),
        F.concat(year, month).alias("created_period"),
    )


def invoice_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's issue date as `yyyyMMdd` and its period as `yyyyMM`."""
    date_key = _format_date_key("issued_at")
    return open_extracts(spark, source).invoices.select(
        "invoice_id",
        date_key.alias("issued_day"),
        F.substring(date_key, 1, 6).alias("invoice_period"),
    )


def payable_folios(spark: SparkSession, source: Source) -> DataFrame:
    """Return the folio derived from each payable's company id and reference number."""
    return open_extracts(spark, source).ap_documents.select(
        "company_id", "ref_no", payable_folio()
    )


def converted_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each statement's amount in home currency."""
    statements = rules.get_statement_facts(open_extracts(spark, source))
    return statements.select("statement_id", "amount", "fx_rate", "converted_amount")


def subcontract_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each subcontract's retained amount, returned amount and balance in home currency."""
    balance = rules.retention_balance().alias("balance")
    subcontracts = rules.get_subcontract_facts(open_extracts(spark, source))
    return subcontracts.select(
        "subcontract_id", "retained_amount", "returned_amount", balance
    )


def vat_withholding(spark: SparkSession, source: Source) -> DataFrame:
    """Return each subcontract's VAT withholding indicator."""
    subcontracts = open_extracts(spark, source).subcontracts
    return subcontracts.select("subcontract_id", "vat_flag", withholds_vat())


def _format_date_key(column_name: str) -> Column:
    return F.date_format(column_name, "yyyyMMdd")
