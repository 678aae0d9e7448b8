"""Routing of rows to accepted and quarantined outputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.sources.versioned import VersionedTable


class QuarantineOutput:
    """Accepted and quarantined outputs, written in one pass and committed atomically.

    Every row is in exactly one output, even if a run is interrupted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = VersionedTable(spark, root, partition_by="verdict", gather=False)

    def save(self, df: DataFrame, faulty: Column, evidence: Sequence[str]) -> None:
        """Overwrite both outputs. Only quarantined rows expose the `evidence` columns."""
        status = F.when(faulty, "quarantined").otherwise("accepted")
        self._table.overwrite(
            df.withColumn("verdict", status), {"evidence": list(evidence)}
        )

    def accepted(self) -> DataFrame:
        """Return the valid rows."""
        return self._table.read(["accepted"]).drop(
            "verdict", *self._table.notes["evidence"]
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid rows with their diagnostic columns."""
        return self._table.read(["quarantined"]).drop("verdict")
