"""Test streaming jobs one micro-batch at a time, recreating them to simulate restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from closebook import reports, streaming
from closebook.sources.schemas import SCHEMAS
from tests.books import ACCENTED, APPROVED, PAID, WAITING, add_worked_example
from tests.stops import fail_before_publish
from tests.support import make_arrow_table, collect_multiset, collect_tuples


class LandingFolder:
    """A file stream source in which each delivered file is read as one micro-batch."""

    def __init__(self, spark, parent_dir, table):
        self._schema = SCHEMAS[table]
        self._folder = parent_dir / table
        self._folder.mkdir()
        self.stream = streaming.read_feed(
            spark, str(self._folder), table, files_per_batch=1
        )

    def deliver(self, *rows):
        path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self._schema), path)


def december_timestamp(day, second=0):
    return datetime(2019, 12, day, second=second)


def make_status_change(statement_id, status_id, changed_at):
    return {
        "statement_id": statement_id,
        "status_id": status_id,
        "changed_at": changed_at,
    }


def make_statement(statement_id, amount, **overrides):
    defaults = {
        "subcontract_id": 1,
        "invoice_id": 1,
        "created_at": december_timestamp(10),
        "fx_rate": 2,
    }
    return defaults | {"statement_id": statement_id, "amount": amount} | overrides


def run_until_failure(job, publication):
    with pytest.raises(
        StreamingQueryException, match="on purpose"
    ), fail_before_publish(publication):
        job.catch_up()


@pytest.mark.parametrize("column", ["subcontract_id", "created_at", "amount"])
def test_stream_fails_on_file_with_missing_column(spark, tmp_path, target, column):
    feed = LandingFolder(spark, tmp_path, "statements")
    incomplete_table = make_arrow_table(
        [make_statement(1, 10)], SCHEMAS["statements"]
    ).drop_columns(column)
    pq.write_table(incomplete_table, tmp_path / "statements" / "lacking.parquet")
    job = streaming.follow_monthly_billing(feed.stream, target)

    with pytest.raises(
        StreamingQueryException, match=f"statements.{column} is missing"
    ):
        job.catch_up()

    assert job.result().isEmpty()


def test_accruals_are_emitted_as_payables_arrive(spark, books, tmp_path, target):
    folder = add_worked_example(books).write()
    documents = books.rows["ap_documents"]
    feed = LandingFolder(spark, tmp_path, "ap_documents")
    feed.deliver(documents[0], documents[0], documents[2] | {"doc_type": "C"})
    job = streaming.follow_accrual_detail(feed.stream, folder, target)
    assert collect_multiset(job.catch_up(), "statement_no") == {("EP-1",): 2}

    feed.deliver(*documents)
    run_until_failure(job, publication=1)
    detail_df = streaming.follow_accrual_detail(feed.stream, folder, target).catch_up()

    assert collect_multiset(detail_df) == collect_multiset(
        reports.accrual_detail(spark, folder)
    )


def test_retention_period_is_emitted_on_first_statement(spark, books, tmp_path, target):
    add_worked_example(books).subcontract(3, contract_no="SC-1")
    books.statement(9, subcontract_id=3, recorded_at=None)
    folder = books.write()
    feed = LandingFolder(spark, tmp_path, "statements")
    job = streaming.follow_open_retentions(feed.stream, folder, target)
    assert job.catch_up().isEmpty()
    feed.deliver(books.rows["statements"][0])
    assert collect_tuples(job.catch_up(), "period") == [("201912",)]

    feed.deliver(*books.rows["statements"])
    run_until_failure(job, publication=1)
    retentions_df = streaming.follow_open_retentions(
        feed.stream, folder, target
    ).catch_up()

    assert collect_multiset(retentions_df) == collect_multiset(
        reports.open_retentions(spark, folder)
    )


def test_statements_and_invoices_join_regardless_of_arrival_order(
    spark, tmp_path, target
):
    statements = LandingFolder(spark, tmp_path, "statements")
    invoices = LandingFolder(spark, tmp_path, "invoices")

    def make_job():
        return streaming.follow_invoice_matches(
            statements.stream, invoices.stream, target
        )

    def collect_matches():
        return collect_multiset(
            make_job().catch_up(), "statement_id", "invoice_period", "converted_amount"
        )

    early_invoice = {"invoice_id": 2, "issued_at": "2001-01-01"}
    statements.deliver(
        make_statement(1, 5),
        make_statement(1, 5),
        make_statement(3, 1, created_at=None),
    )
    invoices.deliver(
        early_invoice, {"invoice_id": 1, "issued_at": "2019-12-31"}, {"invoice_id": 1}
    )
    assert collect_matches() == {}

    statements.deliver(
        make_statement(1, 5),
        make_statement(2, None, invoice_id=2),
        make_statement(4, 1, invoice_id=None),
    )
    invoices.deliver(early_invoice, {"invoice_id": 1, "issued_at": "2020-01-01"})
    run_until_failure(make_job(), publication=2)
    assert collect_matches() == {(1, "202001", 10): 1, (2, "200101", None): 1}


@pytest.mark.parametrize("publication", [1, 2])
def test_correction_is_applied_exactly_once_regardless_of_failure_point(
    spark, tmp_path, target, publication
):
    feed = LandingFolder(spark, tmp_path, "statements")
    feed.deliver(
        make_statement(1, 5),
        make_statement(2, 7, subcontract_id=2),
        make_statement(3, 1, subcontract_id=None),
    )
    job = streaming.follow_monthly_billing(feed.stream, target)
    job.catch_up()
    feed.deliver(
        make_statement(2, 8, recorded_at=december_timestamp(20)),
        make_statement(4, None, subcontract_id=None),
    )
    run_until_failure(job, publication)
    feed.deliver(
        make_statement(2, 900, recorded_at=december_timestamp(19)), make_statement(1, 5)
    )

    totals_df = streaming.follow_monthly_billing(feed.stream, target).catch_up()

    assert collect_multiset(totals_df) == {
        (1, "201912", 2, 26): 1,
        (None, "201912", 2, 2): 1,
    }


def test_late_event_updates_start_time_but_not_current_status(spark, tmp_path, target):
    feed = LandingFolder(spark, tmp_path, "status_history")
    feed.deliver(
        make_status_change(1, APPROVED, december_timestamp(9)),
        make_status_change(2, APPROVED, december_timestamp(9)),
    )
    job = streaming.follow_current_status(feed.stream, target)
    job.catch_up()
    undated_change = make_status_change(3, PAID, None)
    feed.deliver(
        make_status_change(1, WAITING, december_timestamp(1)),
        make_status_change(2, PAID, december_timestamp(9)),
        undated_change,
    )
    run_until_failure(job, publication=1)

    statuses_df = streaming.follow_current_status(feed.stream, target).catch_up()

    assert sorted(collect_tuples(statuses_df)) == [
        (1, APPROVED, december_timestamp(9), december_timestamp(1)),
        (2, PAID, december_timestamp(9), december_timestamp(9)),
    ]


def test_overdue_alerts_are_raised_closed_and_retracted(spark, books, tmp_path, target):
    folder = books.write()
    feed = LandingFolder(spark, tmp_path, "status_history")

    def make_job():
        return streaming.follow_overdue_approvals(feed.stream, folder, target)

    waiting_changes = [
        make_status_change(statement_id, WAITING, december_timestamp(1))
        for statement_id in (1, 2, 3)
    ]
    feed.deliver(
        *waiting_changes,
        make_status_change(4, ACCENTED, december_timestamp(1)),
        make_status_change(5, PAID, december_timestamp(8)),
    )
    assert make_job().catch_up().isEmpty()

    feed.deliver(
        make_status_change(5, PAID, december_timestamp(8, second=1)),
        make_status_change(None, PAID, december_timestamp(30)),
    )
    assert sorted(collect_tuples(make_job().catch_up())) == [
        (n, december_timestamp(1), None) for n in (1, 2, 3)
    ]

    feed.deliver(
        make_status_change(1, APPROVED, december_timestamp(8)),
        make_status_change(2, APPROVED, december_timestamp(9)),
        *waiting_changes,
    )
    run_until_failure(make_job(), publication=2)
    alerts = sorted(collect_tuples(make_job().catch_up()))
    assert alerts == [
        (2, december_timestamp(1), december_timestamp(9)),
        (3, december_timestamp(1), None),
    ]
