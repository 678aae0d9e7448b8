"""Point-in-time retentions computed from movement history rather than current stored totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.money import CONVERTED_TOTAL_TYPE, MONEY_TOTAL_TYPE, sum_money
from closebook.functions.periods import day_of, on_or_before
from closebook.operators.joins import skew_safe_join
from closebook.operators.latest import get_latest_rows
from closebook.operators.ordering import with_adjacent_values, with_running_total
from closebook.params import DEFAULTS, CloseParams
from closebook.reports.contracts import get_reporting_subcontracts
from closebook.reports.ledger import PROJECT_KEY
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.scratch import materialize

MOVEMENT_TOTALS = ("movement_count", "withheld_total", "returned_total")


def retention_balance_as_of(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Compute each reporting subcontract's retention balance from movements up to the cutoff.

    `net_balance` is in the contract currency. `balance` is in home currency, at the contract rate.
    """
    tables = open_extracts(spark, source)
    subcontracts = get_reporting_subcontracts(tables, params, PROJECT_KEY).select(
        "subcontract_id", *PROJECT_KEY, F.col("contract_rate").alias("fx_rate")
    )
    totals = aggregate_movements(get_latest_movements(tables, params.cutoff))
    net_balance = (F.col("withheld_total") - F.col("returned_total")).cast(
        MONEY_TOTAL_TYPE
    )
    # Limit the decimal precision so that Spark does not reduce the scale of the product.
    converted_balance = net_balance.cast("decimal(25,4)") * F.col("fx_rate")
    return (
        skew_safe_join(subcontracts.distinct(), totals, "subcontract_id", "left")
        .fillna(0, MOVEMENT_TOTALS)
        .withColumns(
            {
                "net_balance": net_balance,
                "balance": converted_balance.cast(CONVERTED_TOTAL_TYPE),
            }
        )
    )


def retention_release_matching(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Match retention releases to withholdings in FIFO order.

    Amounts unmatched at the cutoff have a null `withholding_id` or `release_id`. Each subcontract
    has separate running totals for withholdings and releases. Their combined boundaries define
    intervals, and each interval is one match, which avoids a many-to-many join.
    """
    movement_types = ("withholding", "release")
    bounds = _cumulative_movement_bounds(
        get_latest_movements(open_extracts(spark, source), params.cutoff)
    )
    withholding, release = (
        F.coalesce(movement_type, f"{movement_type}_after")
        for movement_type in movement_types
    )
    interval_start = F.greatest(
        *[f"{movement_type}_before.end" for movement_type in movement_types], F.lit(0)
    )
    released_on = F.coalesce(release["day"], F.lit(params.cutoff))
    return with_adjacent_values(
        bounds, ["subcontract_id"], ["end"], movement_types
    ).select(
        "subcontract_id",
        withholding["movement_id"].alias("withholding_id"),
        release["movement_id"].alias("release_id"),
        (F.col("end") - interval_start).cast(MONEY_TOTAL_TYPE).alias("amount"),
        F.datediff(released_on, withholding["day"]).alias("days_held"),
    )


def get_latest_movements(tables: Extracts, cutoff: date | None = None) -> DataFrame:
    """Return the latest record per movement, optionally filtered to those effective by `cutoff`."""
    movements = get_latest_rows(
        tables.retention_movements, ["movement_id"], "recorded_at"
    )
    return movements.where(on_or_before("moved_at", cutoff)) if cutoff else movements


def aggregate_movements(movements: DataFrame) -> DataFrame:
    """Aggregate movements into the MOVEMENT_TOTALS columns per `subcontract_id`."""
    aggregations = [F.count("*"), sum_money("withheld"), sum_money("returned")]
    return (
        movements.groupBy("subcontract_id")
        .agg(*aggregations)
        .toDF("subcontract_id", *MOVEMENT_TOTALS)
    )


def _cumulative_movement_bounds(movements: DataFrame) -> DataFrame:
    """Return one row per subcontract and running total boundary (`end`).

    `withholding` and `release` hold the movements, if any, whose running total equals `end`.
    """
    net_amount = F.coalesce("withheld", F.lit(0)) - F.coalesce("returned", F.lit(0))
    partition_keys = ["subcontract_id", "withholds"]
    sort_keys = ["moved_at", "movement_id"]
    net_movements = (
        movements.where(F.col("subcontract_id").isNotNull() & (net_amount != 0))
        .withColumns({"withholds": net_amount > 0, "size": F.abs(net_amount)})
        .select(*partition_keys, *sort_keys, "size")
    )
    running_totals = with_running_total(
        materialize(net_movements, "net-movements"), partition_keys, sort_keys, "size"
    )
    running_totals = running_totals.withColumnRenamed("running_total", "end")
    movement = F.struct("movement_id", day_of("moved_at").alias("day"), "end")
    bounds = running_totals.groupBy("subcontract_id", "end").agg(
        F.max(F.when(F.col("withholds"), movement)).alias("withholding"),
        F.max(F.when(~F.col("withholds"), movement)).alias("release"),
    )
    return materialize(bounds, "movement-ends")
