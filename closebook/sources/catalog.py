"""Catalog access to the source tables, with separate procurement and accounting namespaces."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.codes import code
from closebook.operators.joins import skew_safe_join
from closebook.sources.extracts import Extracts, conform_to_schema, table_path
from closebook.sources.schemas import (
    CLOSE_TABLES,
    PROCUREMENT_SCHEMAS,
    SCHEMAS,
    SchemaError,
)
from closebook.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Namespaces:
    """Names of the procurement and accounting catalog namespaces."""

    procurement: str = "procurement"
    accounting: str = "accounting"

    def __post_init__(self) -> None:
        for namespace in (self.procurement, self.accounting):
            if not re.fullmatch(r"\w+(\.\w+)?", namespace):
                raise ValueError(f"{namespace!r} is not the name of a namespace")

    def qualified(self, table: str) -> str:
        """Return the namespace-qualified name of a source table."""
        return f"{self.procurement if table in PROCUREMENT_SCHEMAS else self.accounting}.{table}"

    def extracts(self, spark: SparkSession) -> Extracts:
        """Return the tables and views in these namespaces as a source for any job."""
        return Extracts(
            lambda table: conform_to_schema(table, spark.table(self.qualified(table)))
        )

    def register(
        self, spark: SparkSession, folder: str, tables: Iterable[str] = CLOSE_TABLES
    ) -> None:
        """Register the extracts in `folder` as external tables, exposing `projects` as a view.

        Readers trust the catalog schema, so every file is validated before registration.
        """
        tables, extracts = list(tables), Extracts.from_folder(spark, folder)
        if errors := [error for table in tables for error in extracts.faults(table)]:
            raise SchemaError("; ".join(errors))
        for name in (self.procurement, self.accounting):
            location = new_scratch_path(spark, "namespace").replace("'", r"\'")
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{location}'")
        for table in tables:
            name = self.qualified(table)
            external_table = f"{name}_stored" if table == "projects" else name
            path = table_path(folder, table)
            spark.catalog.createTable(external_table, path, "parquet", SCHEMAS[table])
            if external_table != name:
                spark.sql(f"CREATE VIEW {name} AS SELECT * FROM {external_table}")


@contextmanager
def temporary_namespaces(
    spark: SparkSession, folder: str, tables: Iterable[str] = CLOSE_TABLES
) -> Iterator[Namespaces]:
    """Register extracts in two temporary namespaces that are dropped on exit.

    The tables are external, so dropping them does not delete their files, and DataFrames built
    inside the context stay valid.
    """
    run_id = uuid4().hex
    namespaces = Namespaces(f"procurement_{run_id}", f"accounting_{run_id}")
    try:
        namespaces.register(spark, folder, tables)
        yield namespaces
    finally:
        for name in (namespaces.procurement, namespaces.accounting):
            spark.sql(f"DROP NAMESPACE IF EXISTS {name} CASCADE")


@contextmanager
def default_namespace(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily resolve unqualified table names in namespace `name`."""
    previous_namespace = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_namespace)


def catalog_unit_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Join procurement buying units to the accounting projects view, both read from the catalog."""
    with (
        temporary_namespaces(spark, folder, ["org_units", "projects"]) as namespaces,
        default_namespace(spark, namespaces.accounting),
    ):
        units = spark.table(namespaces.qualified("org_units"))
        projects = spark.table("projects")
    units = units.select("org_id", code("project_code")).distinct()
    projects = projects.select(
        code("project_code"), "project_name", code("company_id"), "project_status"
    ).distinct()
    return skew_safe_join(units, projects, "project_code").select(
        "org_id", *projects.columns
    )
