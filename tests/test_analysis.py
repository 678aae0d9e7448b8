"""Edge-case tests for the analysis jobs, using manually calculated expected values."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from closebook import CloseParams, analysis
from tests.books import APPROVED, PAID, REJECTED, WAITING, add_worked_example
from tests.support import collect_multiset, collect_tuples


def add_status_change(books, statement_id, status_id, changed_at):
    values = {
        "statement_id": statement_id,
        "status_id": status_id,
        "changed_at": changed_at,
    }
    books.add("status_history", **values)


def test_accrual_totals_show_report_overstatement_and_deduplication(spark, books):
    totals = analysis.accrual_totals(spark, add_worked_example(books).write())
    assert collect_tuples(totals) == [("0201", "P1", "201912", 3, 450, 650, 450)]


def test_rollforward_carries_balance_until_invoiced(spark, books):
    params = CloseParams(period_from="201911")

    rollforward = analysis.accrual_rollforward(
        spark, add_worked_example(books).write(), params
    )

    assert sorted(collect_tuples(rollforward.drop("company_id", "project_code"))) == [
        ("201911", 0, 0, 0, 0),
        ("201912", 0, 400, 0, 400),
        ("202001", 400, 0, 200, 200),
        ("202002", 200, 0, 200, 0),
    ]


def test_journal_balances_and_reverses_in_invoice_month(spark, books):
    journal = analysis.accrual_journal(spark, add_worked_example(books).write())

    assert set(collect_tuples(journal.drop("company_id", "project_code"))) == {
        ("201912", "accrual", "cost", "05150", None, 300, 0),
        ("201912", "accrual", "cost", "05151", None, 100, 0),
        ("201912", "accrual", "liability", None, "V1", 0, 400),
        ("202001", "reversal", "cost", "05150", None, 0, 100),
        ("202001", "reversal", "cost", "05151", None, 0, 100),
        ("202001", "reversal", "liability", None, "V1", 200, 0),
        ("202002", "reversal", "cost", "05150", None, 0, 200),
        ("202002", "reversal", "liability", None, "V1", 200, 0),
    }


def test_audit_sample_selects_statement_ending_on_sampling_point(spark, books):
    books.subcontract(1)
    for statement_id, amount in enumerate([25, "99.9999", -500, "0.0001", 299, 1]):
        books.statement(statement_id, amount=amount)
    books.statement(0, amount=3)

    sample = analysis.accrual_audit_sample(
        spark, books.write(), first_point=25, interval=100
    )

    sampled_rows = sorted(
        collect_tuples(sample, "statement_id", "running_total", "hits")
    )
    assert sampled_rows == [(0, 25, 1), (3, 125, 1), (4, 424, 2), (5, 425, 1)]
    with pytest.raises(ValueError):
        analysis.accrual_audit_sample(spark, {}, first_point=0)


def test_age_band_bounds_are_inclusive(spark, books):
    bands = {
        0: "0-90",
        90: "0-90",
        91: "91-180",
        180: "91-180",
        365: "181-365",
        366: "over 365",
    }
    for days in bands:
        books.subcontract(days)
        created_at = datetime(2020, 1, 31, 23, 59) - timedelta(days)
        books.statement(days, subcontract_id=days, created_at=created_at)

    aging = analysis.retention_aging(spark, books.write())

    assert dict(collect_tuples(aging, "idle_days", "age_band")) == bands


def test_closing_rate_is_latest_valid_rate_regardless_of_status(spark, books):
    books.subcontract(1)
    books.subcontract(2)
    books.statement(1, fx_rate=9)
    books.statement(2, fx_rate=4, created_at="2020-01-20")
    books.statement(3, fx_rate="4.000001", created_at="2020-01-20", status_id=REJECTED)
    books.statement(4, fx_rate=0, created_at="2020-01-31")
    books.statement(5, fx_rate=7, created_at="2020-02-01")
    books.statement(6, fx_rate=None, subcontract_id=2)

    revalued = analysis.retention_revaluation(spark, books.write())

    assert sorted(
        collect_tuples(revalued, "subcontract_id", "closing_rate", "fx_difference")
    ) == [
        (1, Decimal("4.000001"), Decimal("6.000006")),
        (2, 3, 0),
    ]


def test_durations_truncate_fractional_seconds_after_subtracting(spark, books):
    add_status_change(books, 1, WAITING, "2019-12-01 00:00:00.9")
    add_status_change(books, 1, WAITING, "2019-12-01 00:00:00.9")
    add_status_change(books, 1, PAID, "2019-12-01 00:00:02.1")
    add_status_change(books, 1, APPROVED, "2019-12-01 00:00:02.1")
    add_status_change(books, 1, None, "2019-12-01 00:00:01")

    assert collect_multiset(analysis.status_durations(spark, books.write())) == {
        (WAITING, APPROVED, 1, 1, 1, 1): 1,
        (APPROVED, PAID, 1, 0, 0, 0): 1,
    }


def test_backlog_carries_forward_statuses_from_before_reporting_window(spark, books):
    add_status_change(books, 1, REJECTED, "2009-01-01")
    add_status_change(books, 1, WAITING, "2010-01-01")
    add_status_change(books, 1, APPROVED, "2018-02-01")
    add_status_change(books, 2, WAITING, "2018-01-31 23:59:59.999999")
    two_month_params = CloseParams(period_to="201802")

    backlog = analysis.status_backlog_by_month(spark, books.write(), two_month_params)

    assert set(collect_tuples(backlog)) == {
        ("201801", WAITING, 2, 1),
        ("201802", WAITING, 1, 1),
        ("201802", APPROVED, 1, 0),
    }


def test_vendors_are_grouped_by_shared_non_blank_names(spark, books):
    vendors = [
        ("c", "ÁRIDOS  Sur"),
        ("b ", " áridos sur"),
        ("b", "Norte"),
        ("a", "NORTE"),
    ]
    vendors += [
        ("d", "Aridos Sur"),
        ("e", " "),
        ("f", ""),
        ("", "Norte"),
        (None, "Norte"),
    ]
    for record_id, (tax_id, name) in enumerate(vendors, start=10):
        books.add("contract_origins", origin_id=record_id, vendor_name=name)
        books.subcontract(record_id, origin_id=record_id, vendor_tax_id=tax_id)

    groups = sorted(collect_tuples(analysis.vendor_groups(spark, books.write())))

    assert groups == [(i, "a", 3) for i in "abc"] + [(i, i, 1) for i in "def"]
