"""Streaming file sources and the `StreamJob` wrapper that runs a streaming query."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from closebook.sources import schemas
from closebook.sources.changes import ChangeTable
from closebook.sources.schemas import MISSING_COLUMN, SCHEMAS, SchemaFault
from closebook.sources.scratch import cached
from closebook.sources.versioned import VersionedTable

# One sentinel per data type: an arbitrary value that does not occur in real data.
_MISSING_COLUMN_SENTINELS = {
    schemas.ID: "-7046029254386353131",
    schemas.FLAG: "-1640531527",
    schemas.TEXT: "missing column 9e3779b97f4a7c15",
    schemas.TIME: "6180-03-03 09:08:07.498948",
    schemas.MONEY: "-161803398874989.4848",
    schemas.RATE: "-161803.398875",
}


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files landing in `folder` as a stream with the declared schema of `table`.

    A micro-batch fails if one of its files lacks a column that the job uses, and is retried on the
    next run. Files cannot be validated before they land, so the reader detects a missing column by
    filling it with a sentinel value instead of nulls.
    """
    read_schema, columns = StructType(), []
    for field in SCHEMAS[table]:
        sentinel_sql = f"CAST('{_MISSING_COLUMN_SENTINELS[field.dataType]}' AS {field.dataType.simpleString()})"
        read_schema.add(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel_sql}
        )
        missing_column_error = F.raise_error(
            f"{SchemaFault(table, MISSING_COLUMN, field.name)} in a file in {folder}"
        )
        value = F.col(field.name)
        columns.append(
            F.when(value == F.expr(sentinel_sql), missing_column_error).otherwise(value)
        )
    reader = spark.readStream.schema(read_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder).select(columns).toDF(*read_schema.names)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start.

    Attributes:
        stream: The input streaming DataFrame.
        apply: Writes a micro-batch to the job's tables. A batch may be replayed after a restart.
        target: The directory that holds the job's tables and checkpoint.
        result: Reads the stored result.
        tables: The tables to compact. Every micro-batch adds a directory to them.
    """

    stream: DataFrame
    apply: Callable[[DataFrame], None]
    target: str
    result: Callable[[], DataFrame]
    tables: Sequence[ChangeTable | VersionedTable]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "5 minutes", or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.foreachBatch(self._take).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.target}/progress").start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then return the stored result."""
        self.start().awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Compact each table into one directory. Run periodically, while the job is stopped."""
        for table in self.tables:
            table.compact()

    def _take(self, batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            if not batch.isEmpty():
                self.apply(batch)
