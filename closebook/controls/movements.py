"""Reconciliation of dated retention movements with stored subcontract totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.analysis.movements import (
    MOVEMENT_TOTALS,
    get_latest_movements,
    aggregate_movements,
)
from closebook.functions.findings import presence_indicator
from closebook.functions.money import MONEY_TOTAL_TYPE
from closebook.operators.joins import anti_join, skew_safe_join
from closebook.sources.extracts import Source, open_extracts

_RECONCILED_COLUMNS = {"withheld": "retained_net", "returned": "returned_net"}


def retention_movement_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find subcontracts whose movements, summed over all dates, differ from their stored totals.

    Their balance as of a cutoff is unreliable. Movements of unknown subcontracts are also included.
    """
    tables = open_extracts(spark, source)
    stored_totals = tables.subcontracts.select(
        "subcontract_id", *_RECONCILED_COLUMNS.values()
    ).distinct()
    movement_totals = aggregate_movements(get_latest_movements(tables))
    side = presence_indicator(
        subcontract_only=F.col("is_stored"), movements_only=F.col("movement_count") > 0
    )
    differences = {
        f"{kind}_difference": (
            F.coalesce(net_column, F.lit(0)) - F.col(f"{kind}_total")
        ).cast(MONEY_TOTAL_TYPE)
        for kind, net_column in _RECONCILED_COLUMNS.items()
    }
    return (
        skew_safe_join(
            stored_totals.withColumn("is_stored", F.lit(True)),
            movement_totals,
            "subcontract_id",
            "left",
        )
        .unionByName(
            anti_join(movement_totals, stored_totals, "subcontract_id"),
            allowMissingColumns=True,
        )
        .fillna(0, MOVEMENT_TOTALS)
        .select(*stored_totals.columns, side, *MOVEMENT_TOTALS)
        .withColumns(differences)
        .where("withheld_difference != 0 OR returned_difference != 0")
    )
