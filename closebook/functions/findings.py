"""Column expressions for labeling the results of data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the `conditions` that are true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def presence_indicator(**conditions: Column) -> Column:
    """Return a `side` column: 'both' if both conditions are true, else the name of the true one."""
    (left_name, in_left), (right_name, in_right) = conditions.items()
    side = (
        F.when(in_left & in_right, "both")
        .when(in_left, left_name)
        .otherwise(right_name)
    )
    return side.alias("side")
