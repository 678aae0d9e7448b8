"""Vendor liabilities and entity resolution across tax ids."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.analysis.accruals import STATEMENT_AMOUNT_COLUMNS
from closebook.functions.codes import code, normalize_company_name
from closebook.functions.money import sum_converted, add_totals
from closebook.functions.periods import shift_period
from closebook.operators.graphs import connected_components
from closebook.operators.joins import lookup_join, skew_safe_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports.accruals import build_accrual_rows
from closebook.reports.retentions import build_retention_rows
from closebook.reports.rules import retention_balance
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.scratch import materialize

VENDOR_KEY = ("company_id", "vendor_tax_id")


def accrual_aging(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Sum accruals still uninvoiced at the close into age buckets, per company and vendor.

    Age is measured in months from creation to the closing month.
    """
    created = F.col("created_period")
    amount = F.col("converted_amount")
    age_buckets = {
        f"age_{age}": created == shift_period(params.period, -age) for age in range(3)
    }
    age_buckets["age_3_plus"] = created <= shift_period(params.period, -3)
    accruals = get_uninvoiced_accruals(
        open_extracts(spark, source),
        params,
        (*VENDOR_KEY, *STATEMENT_AMOUNT_COLUMNS, "created_period"),
    )
    return accruals.groupBy(*VENDOR_KEY).agg(
        F.count_distinct("statement_id").alias("statement_count"),
        F.min(created).alias("oldest_period"),
        *[
            sum_converted(F.when(condition, amount)).alias(name)
            for name, condition in age_buckets.items()
        ],
        sum_converted(amount).alias("open_total"),
    )


def top_accrued_vendors(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS, top: int = 10
) -> DataFrame:
    """Rank the `top` vendors with the largest accruals in each company and month.

    Spark applies the rank limit before the shuffle too, so no task holds all of a month's vendors.
    """
    partition_keys = ("company_id", "created_period")
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("accrued"), "vendor_tax_id"
    )
    return (
        build_accrual_rows(
            open_extracts(spark, source),
            params,
            (*partition_keys, "vendor_tax_id", *STATEMENT_AMOUNT_COLUMNS),
        )
        .where(
            F.col("vendor_tax_id").isNotNull() & F.col("converted_amount").isNotNull()
        )
        .groupBy(*partition_keys, "vendor_tax_id")
        .agg(
            F.count_distinct("statement_id").alias("statement_count"),
            sum_converted("converted_amount").alias("accrued"),
        )
        .withColumn("vendor_rank", F.row_number().over(rank_window))
        .where(F.col("vendor_rank") <= top)
        .select(
            *partition_keys,
            "vendor_rank",
            "vendor_tax_id",
            "statement_count",
            "accrued",
        )
    )


def vendor_exposure(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Compute each company's exposure to each vendor at the close, excluding payables.

    Exposure is the sum of uninvoiced accruals and open retentions.
    """
    tables = open_extracts(spark, source)
    accruals = get_uninvoiced_accruals(
        tables, params, (*VENDOR_KEY, *STATEMENT_AMOUNT_COLUMNS)
    )
    retentions = build_retention_rows(
        tables,
        params,
        (*VENDOR_KEY, "subcontract_id", "retained_amount", "returned_amount"),
    )
    return (
        accruals.unionByName(retentions, allowMissingColumns=True)
        .groupBy(*VENDOR_KEY)
        .agg(
            sum_converted("converted_amount").alias("accrued"),
            sum_converted(retention_balance()).alias("retention_balance"),
        )
        .withColumn(
            "exposure", add_totals(F.col("accrued"), F.col("retention_balance"))
        )
    )


def get_uninvoiced_accruals(
    tables: Extracts, params: CloseParams, columns: Sequence[str]
) -> DataFrame:
    """Select distinct `columns` of accruals created by the closing month and invoiced after it."""
    params_to_close = replace(params, period_to=params.closing_month_only().period_to)
    accruals = build_accrual_rows(
        tables, params_to_close, list(dict.fromkeys([*columns, "invoice_period"]))
    )
    return (
        accruals.where(F.col("invoice_period") > params.period)
        .select(*columns)
        .distinct()
    )


def vendor_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group tax ids belonging to the same vendor, using connected components over shared names.

    Names are normalised for case and whitespace. `group_id` is the minimum tax id in the group.
    """
    tables = open_extracts(spark, source)
    contract_vendors = tables.subcontracts.select(
        "origin_id", code("vendor_tax_id")
    ).where(F.col("vendor_tax_id") != "")
    origin_names = tables.contract_origins.select(
        "origin_id", normalize_company_name("vendor_name").alias("name")
    )
    vendor_names = lookup_join(
        contract_vendors, origin_names.where(F.col("name") != ""), "origin_id", ["name"]
    )
    vendor_names = vendor_names.select("vendor_tax_id", "name").distinct()

    # Linking each tax id to the minimum id for its name gives the same components as all pairs.
    min_id_by_name = vendor_names.groupBy("name").agg(
        F.min("vendor_tax_id").alias("first_bearer")
    )
    edges = skew_safe_join(vendor_names, min_id_by_name, "name").drop("name")
    components = connected_components(edges).withColumnRenamed("node", "vendor_tax_id")

    members = materialize(
        contract_vendors.select("vendor_tax_id")
        .distinct()
        .join(components, "vendor_tax_id", "left")
        .withColumn("component", F.coalesce("component", "vendor_tax_id")),
        "vendor-groups",
    )
    groups = members.groupBy("component").agg(
        F.min("vendor_tax_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_safe_join(members, groups, "component").drop("component")
