"""Incremental table updates that avoid rewriting unchanged rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.names import quote_identifiers
from closebook.operators.joins import null_safe_filter_join
from closebook.operators.pruning import build_key_range_filters
from closebook.sources.versioned import CommitMetadata, VersionedTable


class ChangeTable:
    """A keyed merge-on-read table that stores one directory of changes per batch.

    Each batch writes only its own rows, regardless of key distribution. Run `compact` periodically
    to merge the directories into one and keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: str,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Open or create the table at `root`.

        Args:
            key: The ID column used for sorting and lookups.
            reduce_fn: Reduces changes to the smallest equivalent set of rows matching `schema`.
                Applying it incrementally must give the same result as applying it once.
        """
        self._stored = VersionedTable(spark, root).ensure(schema)
        self._key = key
        self._condense = reduce_fn

    @property
    def notes(self) -> dict:
        """The latest value of each commit metadata key."""
        return self._stored.notes

    def merge(self, changes_df: DataFrame, notes: CommitMetadata = None) -> None:
        """Append a batch of changes without reading or rewriting earlier batches."""
        self._stored.append(
            self._condense(changes_df).sortWithinPartitions(self._key), notes
        )

    def read(self) -> DataFrame:
        """Merge the stored changes and return the current rows."""
        return self._condense(self._stored.read())

    def read_keys_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, scanning only their key ranges."""
        (range_filter,) = build_key_range_filters(keys_df, self._key)
        changes_df = self._stored.read().where(range_filter | F.col(self._key).isNull())
        return self._condense(
            null_safe_filter_join(changes_df, keys_df, self._key, "left_semi")
        )

    def compact(self) -> None:
        """Replace the accumulated changes with a snapshot of the current rows, sorted by key."""
        self._stored.overwrite(self.read().orderBy(self._key))


def find_changed_partitions(
    existing_df: DataFrame, new_df: DataFrame, partition: Column
) -> list[str]:
    """Find changed partitions by comparing summed row hashes over the columns of `new_df`."""
    row_hash = F.xxhash64(F.to_json(F.struct(quote_identifiers(new_df.columns)))).cast(
        "decimal(28,0)"
    )
    return [
        row.partition
        for row in existing_df.select(partition, -row_hash)
        .union(new_df.select(partition, row_hash))
        .toDF("partition", "digest")
        .groupBy("partition")
        .agg(F.sum("digest").alias("difference"))
        .where(F.col("difference") != 0)
        .collect()
    ]
