"""Tests for the reports, using a worked example and one case per business rule."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from closebook import CloseParams, Extracts, reports, worksheets
from tests.books import (
    ACCENTED,
    APPROVED,
    INDENTED,
    PAID,
    PAYING,
    REJECTED,
    SHOUTED,
    WAITING,
    ExtractsBuilder,
    add_worked_example,
)
from tests.support import collect_multiset, collect_tuples

ACCRUAL_CASES = {
    "plain": ({}, True),
    "first instant of the month": ({"created_at": "2019-12-01"}, True),
    "last instant of the month before": (
        {"created_at": "2019-11-30 23:59:59.999999"},
        False,
    ),
    "undated": ({"created_at": None}, False),
    "status in capitals and padded": ({"status_id": SHOUTED}, True),
    "status with a leading space": ({"status_id": INDENTED}, False),
    "status for retentions only": ({"status_id": PAYING}, False),
    "unknown VAT": ({"with_vat": None}, False),
    "no amount": ({"amount": None}, True),
    "no line": ({"without": ["statement_lines"]}, False),
    "no allocation": ({"centers": ()}, False),
    "excluded centre, padded": ({"centers": ["05154  "]}, False),
    "excluded centre without its zero": ({"centers": ["5154"]}, True),
    "empty centre": ({"centers": [""]}, True),
    "no history": ({"without": ["status_history"]}, False),
    "no invoice": ({"without": ["invoices"]}, False),
    "undated invoice": ({"issued_at": None}, False),
    "invoiced in the same month of another year": ({"issued_at": "2020-12-10"}, True),
    "no payable": ({"without": ["ap_documents"]}, False),
    "unknown subcontract": ({"subcontract_id": 999}, False),
}
# Case name -> (subcontract overrides, expected in accrual detail, expected in open retentions).
SUBCONTRACT_CASES = {
    "over-returned": ({"returned_net": 11}, True, True),
    "settled": ({"returned_net": 10}, True, False),
    "return missing": ({"returned_net": None}, True, False),
    "zero rate": ({"fx_rate": 0}, True, False),
    "least possible balance": (
        {"returned_net": "9.9999", "fx_rate": "0.000001"},
        True,
        True,
    ),
    "unknown status": ({"status_id": 999}, True, False),
    "padded buyer": ({"buyer_tax_id": "B1  "}, True, True),
    "buyer in lower case": ({"buyer_tax_id": "b1"}, False, False),
    "no buyer": ({"buyer_tax_id": None}, False, False),
    "no origin": ({"origin_id": 999}, False, False),
    "unit without project": ({"org_id": 100}, False, False),
    "other company": ({"org_id": 2}, False, False),
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return add_worked_example(
        ExtractsBuilder(tmp_path_factory.mktemp("example"))
    ).write()


@pytest.fixture(scope="module")
def listed_cases(spark, tmp_path_factory):
    """Return two sets of case names: those in the accrual detail and those in open retentions."""
    builder = ExtractsBuilder(tmp_path_factory.mktemp("cases"))
    builder.project(2, "P2", company_id="0310")
    builder.subcontract(1)
    for case_id, (name, (overrides, _)) in enumerate(ACCRUAL_CASES.items()):
        builder.statement(case_id, statement_no=name, **overrides)
    for case_id, (name, (overrides, *_)) in enumerate(
        SUBCONTRACT_CASES.items(), start=100
    ):
        builder.subcontract(case_id, contract_no=name, **overrides)
        builder.statement(case_id, statement_no=name, subcontract_id=case_id)
    input_dir = builder.write()
    return (
        {
            name
            for (name,) in collect_tuples(
                reports.accrual_detail(spark, input_dir), "statement_no"
            )
        },
        {
            name
            for (name,) in collect_tuples(
                reports.open_retentions(spark, input_dir), "contract_no"
            )
        },
    )


@pytest.mark.parametrize("case", ACCRUAL_CASES)
def test_accrual_rule(listed_cases, case):
    assert (case in listed_cases[0]) == ACCRUAL_CASES[case][1]


@pytest.mark.parametrize("case", SUBCONTRACT_CASES)
def test_subcontract_rule(listed_cases, case):
    assert (
        tuple(case in case_names for case_names in listed_cases)
        == SUBCONTRACT_CASES[case][1:]
    )


def test_accrual_detail_repeats_full_amount_per_cost_center(spark, example):
    columns = ("statement_no", "cost_center", "invoice_period", "converted_amount")
    assert sorted(collect_tuples(reports.accrual_detail(spark, example), *columns)) == [
        ("EP-1", "05150", "202001", 200),
        ("EP-1", "05151", "202001", 200),
        ("EP-2", "05150", "202002", 200),
        ("EP-3", "05150", "201911", 50),
    ]


def test_ledger_accruals_repeat_ledger_row_per_distinct_amount(spark, example):
    pairs = collect_tuples(
        reports.ledger_accruals(spark, example), "booked_cost", "accrual_amount"
    )
    assert sorted(pairs) == [(1, 50), (1, 200), (2, 200)]


def test_retentions_repeat_per_month_through_end_of_cutoff_day(spark, example):
    columns = (
        "contract_no",
        "contract_status",
        "retained_amount",
        "returned_amount",
        "period",
    )
    assert sorted(
        collect_tuples(reports.open_retentions(spark, example), *columns)
    ) == [
        ("SC-1", "Vigente", 30, 12, "201912"),
        ("SC-1", "Vigente", 30, 12, "202001"),
    ]


def test_retentions_join_ledger_on_cost_period_without_leaking_temp_views(
    spark, example
):
    views_before = spark.catalog.listTables()

    pairs = collect_tuples(
        reports.ledger_retentions(spark, example), "booked_cost", "ret_period"
    )

    assert sorted(pairs) == [(1, "201912"), (2, "202001"), (3, "201912")]
    assert spark.catalog.listTables() == views_before


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"legal_name": "BUYER ONE s.a. "}, {"EP-1": 2, "EP-2": 1, "EP-3": 1}),
        ({"legal_name": "Buyer One SA"}, {}),
        ({"ap_posting_period": "202002"}, {"EP-1": 2}),
        ({"invoiced_from": date(2020, 2, 1)}, {"EP-2": 1}),
        ({"excluded_cost_centers": ()}, {"EP-1": 3, "EP-2": 1, "EP-3": 1}),
        ({"with_vat": 0}, {"EP-8": 1}),
        ({"accrual_statuses": ["estadopago pagado"]}, {"EP-2": 1}),
        ({"ap_doc_type": "C"}, {}),
    ],
    ids=str,
)
def test_params_filter_accrual_detail(spark, example, options, expected):
    detail_df = reports.accrual_detail(spark, example, CloseParams(**options))
    assert (
        Counter(
            statement_no
            for (statement_no,) in collect_tuples(detail_df, "statement_no")
        )
        == expected
    )


def test_retention_periods_include_only_configured_statement_statuses(spark, books):
    books.subcontract(1)
    for month, status in enumerate(
        [WAITING, ACCENTED, PAYING, REJECTED, None], start=1
    ):
        books.statement(month, status_id=status, created_at=f"2015-{month:02}-01")

    periods = collect_tuples(reports.open_retentions(spark, books.write()), "period")

    assert sorted(periods) == [("201501",), ("201503",)]


def test_project_is_active_if_any_row_is_active(spark, books):
    books.project(2, "P2", project_status=0)
    books.project(3, "P3", project_status=None)
    books.project(4, "P1", project_status=0)
    for record_id in (1, 2, 3):
        books.subcontract(record_id, org_id=record_id)
        books.statement(record_id, subcontract_id=record_id)

    active_df = reports.retentions_by_project_status(spark, books.write())

    assert collect_tuples(active_df, "contract_no") == [("SC-1",)]


def test_allocation_requires_matching_line_for_any_line_id(spark, books):
    books.subcontract(1)
    books.statement(1, centers=(), without=["statement_lines"])
    existing_ids = [0, 63, 64, -1, 2**63 - 1, -(2**63)]
    missing_ids = [1, 127, 128, -65, 2**32]
    for line_id in existing_ids:
        books.add("statement_lines", statement_id=1, line_id=line_id)
    for line_id in [*existing_ids, *missing_ids, None]:
        books.add(
            "line_allocations",
            statement_id=1,
            line_id=line_id,
            cost_center=str(line_id),
        )

    cost_centers = collect_tuples(
        reports.accrual_detail(spark, books.write()), "cost_center"
    )

    assert sorted(int(center) for (center,) in cost_centers) == sorted(existing_ids)


def test_status_as_of_close_overrides_current_status(spark, books):
    books.subcontract(1)
    histories = {
        1: [(APPROVED, "2019-12-31 23:59:59"), (REJECTED, "2020-01-01")],
        2: [(WAITING, "2019-12-20"), (APPROVED, "2020-01-01")],
        3: [(PAID, "2019-12-20"), (APPROVED, "2019-12-20"), (None, "2019-12-21")],
    }
    for statement_id, status_changes in histories.items():
        books.statement(statement_id, status_id=status_changes[-1][0])
        for status, changed_at in status_changes:
            books.add(
                "status_history",
                statement_id=statement_id,
                status_id=status,
                changed_at=changed_at,
            )

    restated_df = reports.accrual_detail_as_of_close(spark, books.write())

    assert sorted(collect_tuples(restated_df, "statement_no", "status_label")) == [
        ("EP-1", "EstadoPago Aprobado "),
        ("EP-3", "EstadoPago Pagado"),
    ]


@pytest.mark.parametrize("report", [reports.ledger_accruals, reports.ledger_retentions])
def test_ledger_rows_and_extra_columns_pass_through_unchanged(spark, example, report):
    extracts = Extracts.from_folder(spark, example)
    extra_columns = {
        "retentions": F.lit(7),
        "a.note": F.lit("x"),
        "tags": F.expr("map(1, 2)"),
    }
    extended_df = extracts.ledger.withColumns(
        extra_columns | {"company_id": F.lit("0201  ")}
    )

    actual_df = report(spark, extracts.replace(ledger=extended_df.union(extended_df)))

    assert actual_df.columns[: len(extended_df.columns)] == extended_df.columns
    assert collect_multiset(actual_df, "company_id", "retentions", "`a.note`") == {
        ("0201  ", 7, "x"): 6
    }


def test_ledger_accruals_are_sorted_by_second_ledger_column(spark, test_data):
    extracts = Extracts.from_folder(spark, str(test_data / "sf0.01"))
    reordered_df = extracts.ledger.select(
        "period", "booked_cost", *extracts.ledger.columns[:4]
    )

    for ledger_df in (extracts.ledger, reordered_df):
        rows = collect_tuples(
            reports.ledger_accruals(spark, extracts.replace(ledger=ledger_df))
        )
        sort_keys = [(row[1] is not None, row[1]) for row in rows]
        assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)


def test_ledger_by_project_sorts_null_projects_first(spark, books):
    for project_code in ("P2", None, "P1"):
        books.booking("05150", project_code=project_code)

    rows = collect_tuples(worksheets.ledger_by_project(spark, books.write()))

    assert [row[1] for row in rows] == [None, "P1", "P2"]
