from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebook import Extracts, SchemaError, reports
from closebook.sources.catalog import (
    Namespaces,
    catalog_unit_projects,
    default_namespace,
    temporary_namespaces,
)
from closebook.sources.procurement import load_procurement, get_loaded_statement_links
from closebook.sources.scratch import materialize, new_scratch_path, staged
from tests.books import add_worked_example
from tests.support import assert_result, collect_multiset, make_df, collect_tuples


def test_check_reports_all_schema_errors(spark, tmp_path):
    pq.write_table(
        pa.table({"status_id": ["1"], "extra": [1]}), tmp_path / "statuses.parquet"
    )

    with pytest.raises(SchemaError) as exc_info:
        Extracts.from_folder(spark, str(tmp_path)).check("statuses", "invoices")

    assert str(exc_info.value) == (
        "statuses.status_id is string, not bigint; statuses.status_label is missing; "
        "statuses.status_name is missing; invoices cannot be read (PATH_NOT_FOUND)"
    )


def test_dataframe_source_matches_folder_and_only_ledger_keeps_extra_columns(
    spark, books
):
    folder = add_worked_example(books).write()
    source = Extracts.from_folder(spark, folder)
    frames = {
        table: source[table].selectExpr("*", "1 AS balance") for table in books.rows
    }

    from_frames, from_folder = (
        reports.open_retentions(spark, s) for s in (frames, folder)
    )

    assert collect_multiset(from_frames) == collect_multiset(from_folder)
    assert "balance" in Extracts.from_frames(frames).ledger.columns
    with pytest.raises(SchemaError, match="statements is missing"):
        Extracts.from_frames({}).check("statements")


def test_loading_split_org_units_and_string_dates_produces_same_reports(
    spark, books, target
):
    source = Extracts.from_folder(spark, add_worked_example(books).write())
    units = make_df(spark, [(1, "P1")], "org_id long, project_code string")
    entities = make_df(
        spark, [("B1 ", "Buyer One S.A.")], "tax_id string, legal_name string"
    )
    other_tables = {
        table: source[table] for table in books.rows if table != "org_units"
    }
    other_tables["statements"] = source.statements.withColumn(
        "created_at", F.date_format("created_at", "yyyy/MM/dd HH:mm:ss")
    )
    other_tables["invoices"] = source.invoices.withColumn(
        "issued_at", F.date_format("issued_at", "yyyy/MM/dd")
    )

    loaded = load_procurement(units, entities, other_tables, target)

    for report in (reports.accrual_detail, reports.open_retentions):
        assert collect_multiset(report(spark, loaded)) == collect_multiset(
            report(spark, source)
        )
    invalid_date_tables = {
        "invoices": source.invoices.withColumn("issued_at", F.lit("2019/02/30"))
    }
    with pytest.raises(Exception, match="issued_at is not a date: 2019/02/30"):
        load_procurement(units, entities, invalid_date_tables, f"{target}-again")


def test_loaded_statement_links_are_deduplicated(spark, books):
    books.subcontract(1, buyer_tax_id="B1 ")
    books.subcontract(2, org_id=9)
    books.add("org_units", org_id=101, tax_id="B1", legal_name="Buyer Uno S.A.")
    for _ in range(2):
        books.statement(1, approved_at="2019-12-11 23:59:59")
    books.statement(2, subcontract_id=3, invoice_id=None, created_at=None)
    dates = date(2019, 12, 10), date(2019, 12, 11), date(2020, 1, 2)

    assert_result(
        get_loaded_statement_links(Extracts.from_folder(spark, books.write())),
        "statement_id long, created_date date, approved_date date, issued_date date,"
        "project_code string, legal_name string",
        [
            (1, *dates, "P1", "Buyer One S.A."),
            (1, *dates, "P1", "Buyer Uno S.A."),
            (2, *[None] * 5),
        ],
    )


def test_reports_run_on_catalog_tables_and_temporary_namespaces_are_dropped(
    spark, books
):
    folder = add_worked_example(books).write()
    files = sorted(Path(folder).iterdir())
    namespaces = spark.catalog.listDatabases()

    with temporary_namespaces(spark, folder) as registered:
        assert (
            spark.catalog.getTable(registered.qualified("projects")).tableType == "VIEW"
        )
        detail = reports.accrual_detail(spark, registered.extracts(spark))

    assert detail.count() == 4
    assert spark.catalog.listDatabases() == namespaces
    assert sorted(Path(folder).iterdir()) == files


def test_default_namespace_is_restored_even_after_failure(spark, books):
    folder = books.write()
    original_namespace = spark.catalog.currentDatabase()

    assert collect_tuples(catalog_unit_projects(spark, folder)) == [
        (1, "P1", "Site P1", "0201", 1)
    ]
    with (
        pytest.raises(KeyError),
        temporary_namespaces(spark, folder, []) as registered,
        default_namespace(spark, registered.accounting),
    ):
        raise KeyError

    assert spark.catalog.currentDatabase() == original_namespace


def test_namespace_names_reject_sql_injection():
    with pytest.raises(ValueError):
        Namespaces(procurement="a CASCADE")


def test_staged_view_is_dropped_on_context_exit(spark):
    with staged(spark.range(3), "numbers") as view_name:
        numbers_df = spark.table(view_name)

    assert not spark.catalog.tableExists(view_name)
    assert numbers_df.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    df = materialize(spark.range(3), "numbers")

    assert df.count() == 3
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "anything")
