"""Versioned Parquet tables with atomic commits."""

import re
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.operators.joins import null_safe_filter_join
from closebook.sources.versions import VersionLog

CommitMetadata = Mapping[str, Any] | None

# Values that are safe in directory names. Nulls and all other values share a fallback partition.
_SAFE_PARTITION_PATTERN = "[0-9A-Za-z]{1,32}"
_OTHER_PARTITION = "other-values"


class VersionedTable:
    """A Parquet table whose active data directories are tracked in a commit log.

    An instance sees the snapshot that was current when it was opened, plus its own commits. Each
    commit may include `notes`, small JSON metadata values committed atomically with the data.
    Replaced directories stay on disk, so readers of earlier versions are unaffected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> None:
        """Open the table at `root`, which need not exist yet.

        Args:
            partition_by: The string column to partition a new table by. It is also kept in the
                data files to preserve leading zeros, padding and nulls.
            gather: Whether to rebalance partitioned writes into a few evenly sized files.
        """
        self._spark = spark
        self._log = VersionLog(spark, root)
        self._partition_by = self._log.entry.get("partition_by", partition_by)
        self._gather = gather

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._log.number > 0

    @property
    def notes(self) -> dict[str, Any]:
        """The latest value of each commit metadata key."""
        return dict(self._log.entry.get("notes", {}))

    @property
    def partition(self) -> Column:
        """The column expression for each row's partition value."""
        value = F.col(self._partition_by)
        return F.when(value.rlike(rf"\A{_SAFE_PARTITION_PATTERN}\z"), value).otherwise(
            _OTHER_PARTITION
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active data directories, optionally limited to `partitions`."""
        return [f"{self._log.root}/{name}" for name in self._names(partitions)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`."""
        schema = self._schema()
        folders = self.folders(partitions)
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(1).select(null_cols).limit(0)
        return self._spark.read.schema(schema).parquet(*folders)

    def ensure(self, schema: StructType) -> "VersionedTable":
        """Create an empty table if none exists."""
        if not self.exists:
            self._publish(schema, [], None)
        return self

    def require_note(self, key: str, expected: Any) -> None:
        """Raise ValueError if commit metadata `key` is set to a value other than `expected`."""
        if self.notes.get(key, expected) != expected:
            raise ValueError(
                f"{self._log.root} was filled under other {key}: {self.notes[key]}"
            )

    def overwrite(self, df: DataFrame, notes: CommitMetadata = None) -> None:
        """Overwrite the entire table with `df`."""
        self._publish(df.schema, self._write(df), notes)

    def append(self, df: DataFrame, notes: CommitMetadata = None) -> None:
        """Append `df` to the table."""
        self._swap([], df, notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], notes: CommitMetadata = None
    ) -> None:
        """Overwrite `partitions` with `df`, emptying any of them that have no rows in `df`."""
        self._swap(self._names(partitions), df, notes, within=partitions)

    def insert_missing(self, df: DataFrame, among: DataFrame | None = None) -> None:
        """Append the rows of `df` that are not already in the table, comparing all columns.

        If only a subset of the table can contain matches, pass it as `among` to avoid a full scan.
        """
        existing_df = self.ensure(df.schema).read() if among is None else among
        self.append(null_safe_filter_join(df, existing_df, df.columns, "left_anti"))

    def compact(self) -> None:
        """Rewrite the table to consolidate the small directories left by appends."""
        self.overwrite(self.read())

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been saved at {self._log.root}")
        return StructType.fromJson(self._log.entry["schema"])

    def _names(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return self._log.folders
        matches = (
            re.fullmatch(f"{_SAFE_PARTITION_PATTERN}|{_OTHER_PARTITION}", p)
            for p in partitions
        )
        if not self._partition_by or not all(matches):
            raise ValueError(
                f"{self._log.root} cannot have the partitions {list(partitions)}"
            )
        return [
            name
            for name in self._log.folders
            if _parse_partition_value(name) in partitions
        ]

    def _swap(
        self,
        old_folders: list[str],
        df: DataFrame,
        notes: CommitMetadata,
        within: Collection[str] | None = None,
    ) -> None:
        schema = self._schema() if self.exists else df.schema
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self._log.root} holds {schema.simpleString()}; got {df.dtypes}"
            )
        new_folders = self._write(df)
        if within is not None and (
            unexpected := {_parse_partition_value(name) for name in new_folders}
            - set(within)
        ):
            raise ValueError(
                f"rows of {sorted(unexpected)} lie outside the partitions being replaced"
            )
        self._publish(
            schema,
            [*set(self._log.folders).difference(old_folders), *new_folders],
            notes,
        )

    def _write(self, df: DataFrame) -> list[str]:
        folder = self._log.new_data_folder()
        if not self._partition_by:
            df.write.parquet(f"{self._log.root}/{folder}")
            return [folder]
        output_df = df.withColumn("_part", self.partition)
        if self._gather:
            output_df = output_df.hint("rebalance", "_part")
        output_df.write.partitionBy("_part").parquet(f"{self._log.root}/{folder}")
        return self._log.subfolders(folder)

    def _publish(
        self, schema: StructType, folders: list[str], notes: CommitMetadata
    ) -> None:
        entry = {
            "schema": schema.jsonValue(),
            "partition_by": self._partition_by,
            "notes": self.notes | dict(notes or {}),
        }
        self._log.publish(entry | {"folders": sorted(folders)})


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("/_part=")[2]
