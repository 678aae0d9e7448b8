"""Tests for jobs that persist their output, including reruns and recovery from failures."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from closebook import CloseParams, Extracts, SchemaError, VersionedTable, plans, reports
from closebook.controls import statement_validation
from closebook.definitions import load_sql_definition
from closebook.plans.close import compute_control_totals, open_close_bundle
from closebook.plans.posting import MEASURES, add_measures, load_ledger
from closebook.plans.refresh import open_statement_table
from closebook.sources.quarantine import QuarantineOutput
from tests.books import add_worked_example
from tests.stops import InjectedFailure, fail_before_publish
from tests.support import assert_matches_sql, collect_multiset, collect_tuples


def test_close_rerun_overwrites_only_its_own_output(spark, books, target):
    add_worked_example(books)
    other_params = CloseParams(cutoff=date(2019, 12, 31), companies=["0201"])
    plans.month_end_close(spark, books.write(), other_params, target)
    plans.month_end_close(spark, books.write(), target=target)
    books.statement(9, amount=7)

    totals = collect_tuples(plans.month_end_close(spark, books.write(), target=target))

    assert len(totals) == 9
    assert sorted(row for row in totals if row[2:] != (0, 0)) == [
        ("accrual_detail", "0201", 5, 657),
        ("ledger_accruals", "0201", 4, 457),
        ("ledger_retentions", "0201", 3, 54),
    ]
    assert open_close_bundle(spark, target).read("accrual_detail").count() == 5
    assert (
        open_close_bundle(spark, target, other_params).read("accrual_detail").count()
        == 4
    )


def test_close_writes_nothing_on_invalid_params_or_schema(spark, books, target):
    input_dir = add_worked_example(books).write()
    with pytest.raises(ValueError, match="outside the creation window"):
        plans.month_end_close(spark, input_dir, CloseParams(period="202012"), target)

    path = f"{input_dir}/ap_documents.parquet"
    pq.write_table(pq.read_table(path).drop_columns("doc_type"), path)
    with pytest.raises(SchemaError, match="ap_documents.doc_type is missing"):
        plans.month_end_close(spark, input_dir, target=target)

    assert not Path(target).exists()


@pytest.mark.parametrize(
    "narrowing", [{"ap_posting_period": "202002"}, {"project_status": 0}]
)
def test_filtered_close_does_not_overwrite_full_close(spark, books, target, narrowing):
    input_dir = add_worked_example(books).write()
    filtered_params = CloseParams(**narrowing)
    full_totals = collect_multiset(
        plans.month_end_close(spark, input_dir, target=target)
    )

    assert (
        collect_multiset(
            plans.month_end_close(spark, input_dir, filtered_params, target)
        )
        != full_totals
    )

    assert (
        collect_multiset(compute_control_totals(open_close_bundle(spark, target)))
        == full_totals
    )


def test_missing_column_fails_before_modifying_published_partition(
    spark, books, target
):
    input_dir = add_worked_example(books).write()
    plans.publish_accrual_detail(spark, input_dir, target=target)
    published_paths = sorted(Path(target).rglob("*"))
    path = f"{input_dir}/ap_documents.parquet"
    pq.write_table(pq.read_table(path).drop_columns("doc_type"), path)

    with pytest.raises(SchemaError, match="ap_documents.doc_type is missing"):
        plans.publish_accrual_detail(spark, input_dir, target=target)

    assert sorted(Path(target).rglob("*")) == published_paths


def test_publish_overwrites_only_closing_month_partition(spark, books, target):
    add_worked_example(books).statement(9, created_at="2019-11-15")
    input_dir = books.write()
    plans.publish_accrual_detail(spark, input_dir, CloseParams(period="201911"), target)
    assert plans.publish_accrual_detail(spark, input_dir, target=target).count() == 4

    plans.publish_accrual_detail(
        spark, input_dir, CloseParams(companies=["0310"]), target
    )

    assert collect_tuples(VersionedTable(spark, target).read(), "statement_no") == [
        ("EP-9",)
    ]


def test_interrupted_backfill_resumes_without_rewriting_finished_months(
    spark, books, target
):
    books.subcontract(1)
    for statement_id, day in enumerate(
        ["2018-01-01", "2018-12-31", "2019-01-01", "2020-02-29"]
    ):
        books.statement(statement_id, created_at=day)
    input_dir = books.write()
    with pytest.raises(InjectedFailure), fail_before_publish(publication=2):
        plans.backfill_accrual_detail(spark, input_dir, target=target)
    table = VersionedTable(spark, target)
    finished_folders = table.folders()
    assert table.notes["finished_months"] == CloseParams().window[:12]
    table.append(
        table.read().replace("201812", "201902").where("created_period = '201902'")
    )

    totals_df = plans.backfill_accrual_detail(
        spark, input_dir, target=target, months_per_step=14
    )

    assert_matches_sql(
        totals_df, load_sql_definition("backfill_accrual_detail"), input_dir
    )
    assert set(finished_folders) < set(VersionedTable(spark, target).folders())
    with pytest.raises(ValueError, match="other rules"):
        plans.backfill_accrual_detail(
            spark, input_dir, CloseParams(companies=["0310"]), target
        )


def test_add_measures_is_metadata_only_and_idempotent(spark, books, target):
    ledger_df = Extracts.from_folder(spark, add_worked_example(books).write()).ledger
    ledger_df.write.saveAsTable("narrow_ledger", path=target)
    file_mtimes = {path: path.stat().st_mtime_ns for path in Path(target).iterdir()}

    add_measures(spark, "narrow_ledger")
    add_measures(spark, "narrow_ledger")

    extended_df = spark.newSession().table("narrow_ledger")
    assert extended_df.dtypes == [
        *ledger_df.dtypes,
        *[(name, "decimal(25,0)") for name in MEASURES],
    ]
    assert collect_multiset(extended_df, *MEASURES) == {(None, None, None): 4}
    assert {
        path: path.stat().st_mtime_ns for path in Path(target).iterdir()
    } == file_mtimes
    spark.sql("DROP TABLE narrow_ledger")


def test_ledger_write_does_not_overwrite_non_empty_directory(spark, books):
    input_dir = add_worked_example(books).write()
    files = sorted(Path(input_dir).iterdir())

    with pytest.raises(AnalysisException, match="non-empty"):
        plans.ledger_add_measures(spark, input_dir, target=input_dir)

    assert sorted(Path(input_dir).iterdir()) == files


def test_postings_preserve_other_measures_and_recover_from_failure(
    spark, books, target
):
    add_worked_example(books).statement(9, "2019-11-01", amount="0.5")
    books.booking("05150 ", period=None, booked_cost=5)
    input_dir = books.write()
    plans.ledger_post_retentions(spark, input_dir, target=target)
    table_before = VersionedTable(spark, target)
    with pytest.raises(InjectedFailure), fail_before_publish(publication=1):
        plans.ledger_post_accruals(spark, input_dir, target=target)
    assert collect_multiset(VersionedTable(spark, target).read()) == collect_multiset(
        table_before.read()
    )

    plans.ledger_post_accruals(spark, input_dir, target=target)
    plans.ledger_provision_cost(spark, input_dir, target=target)
    ledger_df = plans.ledger_post_accruals(spark, input_dir, target=target)

    assert sorted(collect_tuples(ledger_df, "booked_cost", *MEASURES)) == [
        (1, 306, 251, 18),
        (2, 102, 200, 18),
        (3, 3, None, 18),
        (4, None, None, None),
        (5, 306, 251, None),
    ]
    assert VersionedTable(spark, target).folders(["202002"]) == table_before.folders(
        ["202002"]
    )


@pytest.mark.parametrize(
    ("post", "measure", "december", "january"),
    [
        (plans.ledger_post_accruals, "statement_provisions", 100, 70),
        (plans.ledger_post_retentions, "retentions", 18, 18),
        (plans.ledger_provision_cost, "provision_cost", 101, 74),
    ],
)
def test_successive_closes_update_same_ledger(
    spark, books, target, post, measure, december, january
):
    books.subcontract(1)
    books.statement(1)
    books.booking("05150", booked_cost=1)
    books.booking("05150", "201901", "201901", booked_cost=2)
    books.booking("05150", None, None, booked_cost=9)
    post(spark, books.write(), target=target)
    unchanged_folders = VersionedTable(spark, target).folders(["201901"])
    books.rows["ledger"][0]["booked_cost"] = 3
    books.rows["ledger"].pop()
    books.statement(2, "2020-02-03", created_at="2020-01-15", amount=70)
    books.booking("05150", "202001", "202001", booked_cost=4)
    books.booking("05150", "2020-01", None, booked_cost=5)

    for _ in range(2):
        ledger_df = post(spark, books.write(), CloseParams.for_period("202001"), target)

    expected = [(2, None), (3, december), (4, january), (5, None)]
    assert sorted(collect_tuples(ledger_df, "booked_cost", measure)) == expected
    assert VersionedTable(spark, target).folders(["201901"]) == unchanged_folders


def test_ledger_schema_evolution_preserves_measures(spark, books, target):
    extracts = Extracts.from_folder(spark, add_worked_example(books).write())
    posted_df = plans.ledger_post_retentions(spark, extracts, target=target)
    extended_extracts = extracts.replace(
        ledger=extracts.ledger.selectExpr("*", "'x' AS `a.note`")
    )

    loaded_df = load_ledger(spark, extended_extracts, target).read()

    assert "a.note" in loaded_df.columns and collect_multiset(
        loaded_df, *posted_df.columns
    ) == collect_multiset(posted_df)


def test_rebuilt_ledger_has_unique_keys_and_reconciles_to_payables(spark, books):
    books.booking("05150", booked_cost=100)
    books.booking("05150  ", "2019-12", company_id="201", booked_cost=-30)
    books.booking("05150", company_id=None, booked_cost=None)
    books.booking("05150", project_code="P9", booked_cost=5)
    for doc_type, amount in (("D", 90), ("D", 90), ("P", -90)):
        posting = {
            "doc_type": doc_type,
            "posting_period": "201912",
            "doc_amount": amount,
        }
        books.add("ap_documents", company_id="0201 ", **posting)

    assert collect_multiset(plans.ledger_rebuild(spark, books.write())) == {
        ("0201", "P1", "05150", "201912", "201912", 70, 0, 3, "ledger"): 1,
        ("0201", "P9", "05150", "201912", "201912", 5, 0, 1, "unknown_project"): 1,
        ("0201", None, None, "201912", "201912", 0, 15, 0, "payables"): 1,
    }


def test_merge_is_order_independent_and_idempotent(spark, books, target):
    books.add(
        "statements", statement_id=1, amount=1, recorded_at="2019-12-01", with_vat=1
    )
    books.add("statements", statement_id=1, amount=2, recorded_at="2020-01-05")
    books.add("statements", statement_id=1, amount=3)
    books.add("statements", statement_id=2, amount=3)
    statements_df = Extracts.from_folder(spark, books.write()).statements
    table = open_statement_table(spark, target)

    for amount in (2, 3, 1, 3):
        table.merge(statements_df.where(f"amount = {amount}"))

    merged_rows = collect_tuples(table.read(), "statement_id", "amount", "with_vat")
    assert sorted(merged_rows) == [(1, 2, None), (2, 3, None)]


def test_late_arriving_amounts_are_added_once_without_rewriting_other_months(
    spark, books, target
):
    books.subcontract(1)
    books.statement(1, amount=10)
    books.statement(2, amount=None)
    books.statement(3, amount=30, created_at="2019-11-10")
    plans.accrual_late_refresh(spark, books.write(), target=target)
    november_folders = VersionedTable(spark, target).folders(["201911"])
    books.statement(4, "2020-02-01", amount=40)
    books.statement(5, amount=50, recorded_at=None)
    books.statement(6, amount=None, recorded_at="2020-02-01")

    for _ in range(2):
        refreshed_df = plans.accrual_late_refresh(spark, books.write(), target=target)

    expected = [(10, False), (None, False), (30, False), (40, True), (50, True)]
    assert collect_multiset(
        refreshed_df, "converted_amount", "is_late"
    ) == dict.fromkeys(expected, 1)
    assert VersionedTable(spark, target).folders(["201911"]) == november_folders


def test_refresh_includes_late_payables_and_rejects_changed_rules(spark, books, target):
    books.subcontract(1)
    books.statement(1, amount=10)
    books.statement(2, amount=20, without=["ap_documents"])
    assert plans.accrual_late_refresh(spark, books.write(), target=target).count() == 1
    books.add("ap_documents", company_id="0201", ref_no="2", doc_type="D")
    books.add("line_allocations", statement_id=1, line_id=1, cost_center="05151")
    input_dir = books.write()

    refreshed_df = plans.accrual_late_refresh(spark, input_dir, target=target)

    assert collect_multiset(refreshed_df.drop("is_late")) == collect_multiset(
        reports.accrual_amounts(spark, input_dir)
    )
    assert collect_multiset(refreshed_df, "is_late") == {(False,): 1, (True,): 2}
    with pytest.raises(ValueError, match="other rules"):
        plans.accrual_late_refresh(spark, input_dir, CloseParams(with_vat=0), target)


def test_validation_routes_every_row_to_exactly_one_output(spark, books, target):
    books.subcontract(1)
    for statement_id, overrides in [
        (1, {}),
        (1, {}),
        (2, {}),
        (2, {"amount": None}),
        (3, {"fx_rate": 0}),
    ]:
        books.statement(statement_id, **overrides)
    input_dir = books.write()

    findings_df = statement_validation(spark, input_dir, target)

    output = QuarantineOutput(spark, target)
    assert sorted(collect_tuples(findings_df)) == [
        (2, "conflicting_rows", 2),
        (2, "no_amount", 1),
        (3, "bad_rate", 1),
    ]
    assert collect_multiset(output.accepted(), "statement_id") == {(1,): 2}
    combined_df = output.accepted().union(output.quarantined().drop("reasons"))
    assert collect_multiset(combined_df) == collect_multiset(
        Extracts.from_folder(spark, input_dir).statements
    )
