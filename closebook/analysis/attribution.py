"""Attribution of posted payables to projects and cost items."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import code
from closebook.functions.money import MONEY_TOTAL_TYPE, round_to_whole_units
from closebook.operators.apportion import apportion_large_groups
from closebook.operators.joins import anti_join, lookup_join, skew_safe_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import rules
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.scratch import materialize

_POSTING_KEY = ("folio", "company_id", "posting_period")
_COST_ITEM_KEY = ("project_code", "cost_item")
_SMALLEST_AMOUNT = Decimal("0.0001")


def payable_cost_attribution(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Attribute posted payables to projects and cost items, keeping unmatched amounts.

    Each payable is split in proportion to its folio's statement allocations, in home currency.
    Payables with no positive allocations are reported in full under a null project and cost item.
    Shares sum exactly to the payables of each company and month.
    """
    tables = open_extracts(spark, source)
    postings = (
        rules.get_posting_documents(tables, params)
        .where(F.col("doc_amount").isNotNull())
        .distinct()
        .groupBy("folio", code("company_id"), "posting_period")
        .agg(F.count("*"), round_to_whole_units(F.sum("doc_amount") / _SMALLEST_AMOUNT))
        .toDF(*_POSTING_KEY, "documents", "units")
    )
    weights = materialize(_allocation_weights(tables), "folio-weights")
    matched = skew_safe_join(postings, weights, "folio").withColumn(
        "posting", F.struct(*_POSTING_KEY)
    )
    shares = apportion_large_groups(
        materialize(matched, "traced-payables"),
        ["posting"],
        _COST_ITEM_KEY,
        "units",
        "weight",
        "share",
    )
    unmatched = anti_join(postings, weights, "folio").withColumn(
        "share", F.col("units")
    )
    cost = (F.sum("share").cast("decimal(32,0)") * _SMALLEST_AMOUNT).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        shares.unionByName(unmatched, allowMissingColumns=True)
        .groupBy("company_id", *_COST_ITEM_KEY, "posting_period")
        .agg(F.sum("documents").alias("document_count"), cost.alias("payable_cost"))
    )


def _allocation_weights(tables: Extracts) -> DataFrame:
    """Return positive allocation totals per folio, project and cost item.

    Weights are expressed in millionths of the home currency.
    """
    buying_units = rules.get_buying_units(tables).dropna()
    subcontracts = lookup_join(
        tables.subcontracts, buying_units, "org_id", ["project_code"]
    )
    invoiced = lookup_join(
        tables.statements, rules.get_invoice_facts(tables), "invoice_id", ["folio"]
    )
    invoiced = lookup_join(invoiced, subcontracts, "subcontract_id", ["project_code"])
    invoiced = invoiced.select(
        "folio", "statement_id", "fx_rate", "project_code"
    ).distinct()
    valid_allocations = tables.line_allocations.where(F.col("cost_center").isNotNull())
    allocation_totals = rules.aggregate_allocations(
        valid_allocations, ["statement_id", "cost_center"]
    )
    scaled_fx_rate = (F.col("fx_rate") * 10**6).cast("decimal(12,0)")
    return (
        skew_safe_join(invoiced, allocation_totals, "statement_id")
        .groupBy("folio", "project_code", F.col("cost_center").alias("cost_item"))
        .agg(F.sum(F.col("allocated_total") * scaled_fx_rate).alias("weight"))
        .where(F.col("weight") > 0)
    )
