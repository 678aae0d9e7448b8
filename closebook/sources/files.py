"""Per-file schema validation for Parquet tables.

Spark infers a directory's schema from one file and reads columns missing from other files as
nulls. Schema merging would also hide missing columns, so each file is validated separately.

Executors read only the Parquet footers to group files by physical schema. Spark's own reader then
infers the schema of one file per group. A file whose footer Arrow cannot access or parse gets its
own group. This is slower, but ensures that validation always uses the schema Spark sees.
"""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, lru_cache
from hashlib import sha256
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.sources.schemas import (
    SCHEMAS,
    UNREADABLE,
    SchemaFault,
    SchemaError,
    find_schema_faults,
)

_LAYOUT_BATCH_SIZE = 16


@dataclass(frozen=True)
class FileSchemaGroup:
    """Files that share a physical schema. `schema` is None if they are unreadable."""

    key: str
    first_file: str
    file_count: int
    schema: StructType | None
    faults: list[SchemaFault]


class StoredTable:
    """A source table stored as a Parquet file or directory, with its files listed when opened.

    Files are listed recursively. A declared column may also come from Hive-style partition
    directories (`<column>=<value>`).

    Attributes:
        layouts: The schema groups, sorted by the path of their first file.
    """

    def __init__(self, spark: SparkSession, table: str, path: str) -> None:
        """List and inspect the files. Raises SchemaError only if there are none."""
        self.spark = spark
        self.table = table
        self.path = path
        self._by_folder: set[str] = set()
        try:
            self._rows = self.reader().parquet(path)
        except AnalysisException as error:
            raise SchemaError(
                f"{table} cannot be read ({error.getCondition()})"
            ) from error
        self._files = self._rows.inputFiles()
        if not self._files:
            raise SchemaError(f"{table} has no files")
        self._by_folder = set.intersection(*map(self._folder_columns, self._files))
        if table != "ledger":
            self._by_folder &= set(SCHEMAS[table].names)
        self.layouts = self._layouts()

    def reader(self) -> DataFrameReader:
        """Return a reader with the declared schema that includes every file, valid or not."""
        reader = self.spark.read.schema(SCHEMAS[self.table])
        return reader.option("recursiveFileLookup", not self._by_folder)

    def files(self) -> DataFrame:
        """Return each file's URI (`path`) and schema group key (`layout`)."""
        paths_df = self.spark.createDataFrame(pa.table({"path": self._files}))
        if len(self._files) == 1:
            return paths_df.withColumn("layout", F.col("path"))
        return paths_df.mapInArrow(_make_footer_reader(), "path string, layout string")

    def rows(self) -> DataFrame:
        """Read the declared columns or, for the ledger, all columns across files in stored order.

        If any file is invalid, raises SchemaError listing each violation and an affected file.
        """
        if errors := self._complaints():
            raise SchemaError("; ".join(errors))
        read_schema = (
            self._all_columns() if self.table == "ledger" else SCHEMAS[self.table]
        )
        if read_schema.names == SCHEMAS[self.table].names and not self._by_folder:
            return self._rows
        df = self.reader().schema(read_schema).parquet(self.path)
        return df if self.table == "ledger" else df.select(read_schema.names)

    def _all_columns(self) -> StructType:
        fields = {}
        for group in self.layouts:
            fields |= {
                f.name.lower(): f for f in group.schema if f.name.lower() not in fields
            }
        return StructType(list(fields.values()))

    def _layouts(self) -> list[FileSchemaGroup]:
        if len(self._files) == 1:
            return [self._inspect(self._files[0], self._files[0], 1)]
        group_rows = (
            self.files().groupBy("layout").agg(F.min("path"), F.count("*")).collect()
        )
        with ThreadPoolExecutor(_LAYOUT_BATCH_SIZE) as pool:
            groups = pool.map(lambda row: self._inspect(*row), group_rows)
            return sorted(groups, key=lambda group: group.first_file)

    def _inspect(self, key: str, first_file: str, file_count: int) -> FileSchemaGroup:
        try:
            schema = _read_file_schema(self.spark, first_file)
        except (Py4JJavaError, PySparkException):
            return FileSchemaGroup(
                key, first_file, file_count, None, [SchemaFault(self.table, UNREADABLE)]
            )
        partition_cols = self._by_folder - {name.lower() for name in schema.names}
        schema = StructType(
            [*schema, *(f for f in SCHEMAS[self.table] if f.name in partition_cols)]
        )
        return FileSchemaGroup(
            key, first_file, file_count, schema, find_schema_faults(self.table, schema)
        )

    def _folder_columns(self, uri: str) -> set[str]:
        _, table_dir, relative_path = unquote(uri).rpartition(
            f"/{self.path.rpartition('/')[2]}/"
        )
        return (
            set(re.findall(r"([^/=]+)=[^/]*/", relative_path.lower()))
            if table_dir
            else set()
        )

    def _complaints(self) -> list[str]:
        groups_by_fault: dict[SchemaFault, list[FileSchemaGroup]] = {}
        for group in self.layouts:
            for fault in group.faults:
                groups_by_fault.setdefault(fault, []).append(group)
        if len(self._files) == 1:
            return list(map(str, groups_by_fault))
        return [
            f"{fault} in {sum(group.file_count for group in groups)} of {len(self._files)} "
            f"files, first in {unquote(groups[0].first_file)}"
            for fault, groups in groups_by_fault.items()
        ]


def read_validated(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Validate and read a `StoredTable`. A single-file table is not revalidated while unchanged."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.exists(hadoop_path) and file_system.getFileStatus(hadoop_path)
    if status and status.isFile():
        return _read_single_file(
            spark, table, path, status.getLen(), status.getModificationTime()
        )
    return StoredTable(spark, table, path).rows()


@lru_cache(maxsize=256)
def _read_single_file(
    spark: SparkSession, table: str, path: str, *_version: int
) -> DataFrame:
    return StoredTable(spark, table, path).rows()


@lru_cache(maxsize=256)
def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _read_file_schema(spark: SparkSession, uri: str) -> StructType:
    glob_escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
    return (
        spark.read.option("ignoreCorruptFiles", False).parquet(glob_escaped_path).schema
    )


def _make_footer_reader() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a self-contained footer reader, so executors don't need this package installed."""

    def resolve_filesystem(
        scheme: str, authority: str
    ) -> tuple[FileSystem | None, str]:
        try:
            return FileSystem.from_uri(
                f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
            )
        except (OSError, pa.ArrowException):
            return None, ""

    def fingerprint_schema(uri: str, get_filesystem: Callable) -> str:
        parts = urlsplit(uri)
        file_system, root = get_filesystem(parts.scheme, parts.netloc)
        if file_system is None:
            return uri
        try:
            with file_system.open_input_file(
                root.rstrip("/") + unquote(parts.path)
            ) as file:
                footer = pq.read_metadata(file)
            columns = [
                (c.path, c.physical_type, str(c.logical_type)) for c in footer.schema
            ]
            repetition_levels = [
                column.max_repetition_level for column in footer.schema
            ]
        except (OSError, ValueError, pa.ArrowException):
            return uri
        # For files it wrote, Spark prefers the schema it embedded in the footer metadata.
        spark_schema = (footer.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata"
        )
        return sha256(
            repr((columns, repetition_levels, spark_schema)).encode()
        ).hexdigest()

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(resolve_filesystem)
        for batch in batches:
            keys = [
                fingerprint_schema(uri, get_filesystem)
                for uri in batch["path"].to_pylist()
            ]
            yield batch.append_column("layout", pa.array(keys, pa.string()))

    return add_fingerprints
