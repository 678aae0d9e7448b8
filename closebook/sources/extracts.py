"""Storage-independent access to the source tables for a close."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from closebook.sources.files import read_validated
from closebook.sources.schemas import (
    CLOSE_TABLES,
    SCHEMAS,
    SchemaError,
    find_schema_faults,
)

Reader = Callable[[str], DataFrame]


class Extracts:
    """Lazily loaded procurement and accounting tables.

    Access a table as `tables.statements` or `tables["statements"]`.
    """

    def __init__(self, reader: Reader) -> None:
        """Wrap a reader that loads a table by name and raises SchemaError if it is invalid."""
        self._read = cache(reader)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Extracts":
        """Read tables from `<folder>/<table>.parquet` using their declared schemas.

        On first access, each of a table's files is validated against the declared schema, so a
        missing column is never silently read as nulls. The ledger keeps its own column order and
        any extra columns, because the ledger reports pass them through.
        """
        return cls(
            lambda table: read_validated(spark, table, table_path(folder, table))
        )

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> "Extracts":
        """Wrap DataFrames keyed by table name. Only the tables a job reads are required."""

        def read_table(table: str) -> DataFrame:
            if table not in frames:
                raise SchemaError(f"{table} is missing")
            return conform_to_schema(table, frames[table])

        return cls(read_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(f"there is no source table named {table!r}")
        return self._read(table)

    def replace(self, **frames: DataFrame) -> "Extracts":
        """Return a copy with the given tables replaced."""
        return Extracts(lambda table: frames[table] if table in frames else self[table])

    def transform(
        self, table: str, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> "Extracts":
        """Return a copy that loads `table` and applies `transform_fn` to it on first access."""
        return Extracts(
            lambda name: transform_fn(self[name]) if name == table else self[name]
        )

    def check(self, *tables: str) -> None:
        """Validate `tables` (default: `CLOSE_TABLES`), reporting all errors in one SchemaError."""
        errors = [
            error for table in tables or CLOSE_TABLES for error in self.faults(table)
        ]
        if errors:
            raise SchemaError("; ".join(errors))

    def faults(self, table: str) -> list[str]:
        """Return the validation errors for `table`, or an empty list if it is valid."""
        try:
            self._read(table)
        except SchemaError as error:
            return [str(error)]
        return []


Source = str | Mapping[str, DataFrame] | Extracts


def open_extracts(spark: SparkSession, source: Source) -> Extracts:
    """Open a job's `source`: a directory, DataFrames keyed by table name, or `Extracts`."""
    if isinstance(source, Extracts):
        return source
    if isinstance(source, Mapping):
        return Extracts.from_frames(source)
    return Extracts.from_folder(spark, str(source))


def table_path(folder: str, table: str) -> str:
    """Return the Parquet path of `table` in an extracts directory."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Validate `df` and select the declared columns of `table`. The ledger keeps all columns."""
    if faults := find_schema_faults(table, df.schema):
        raise SchemaError("; ".join(map(str, faults)))
    return df if table == "ledger" else df.select(SCHEMAS[table].names)
