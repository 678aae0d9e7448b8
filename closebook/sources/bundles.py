"""Publish related outputs atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook.sources.versions import VersionLog


class OutputBundle:
    """A set of named Parquet datasets that atomically replaces its previous version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._log = VersionLog(spark, root)
        self._start_draft()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage a dataset and read it back. It is not visible to readers until `publish`."""
        path = f"{self._log.root}/{self._draft}/{name}"
        rows.write.parquet(path)
        self._schemas[name] = rows.schema.jsonValue()
        return self.spark.read.schema(rows.schema).parquet(path)

    def publish(self) -> None:
        """Commit the datasets staged since the last publish as the current version."""
        self._log.publish({"schemas": self._schemas, "folders": [self._draft]})
        self._start_draft()

    def folder(self, name: str) -> str:
        """Return the path to the current version of dataset `name`."""
        if name not in self._log.entry.get("schemas", {}):
            raise FileNotFoundError(f"no {name} has been published at {self._log.root}")
        return f"{self._log.root}/{self._log.folders[0]}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current version of dataset `name`."""
        path = self.folder(name)
        schema = StructType.fromJson(self._log.entry["schemas"][name])
        return self.spark.read.schema(schema).parquet(path)

    def _start_draft(self) -> None:
        self._draft = self._log.new_data_folder()
        self._schemas: dict[str, dict] = {}
