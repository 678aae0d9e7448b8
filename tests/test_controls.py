"""Edge-case tests for the controls, using manually derived expected findings."""

from decimal import Decimal

from closebook import controls
from tests.books import CLOSED, REJECTED
from tests.support import collect_multiset, collect_tuples


def add_payable(books, ref_no, posting_period, doc_amount=None, **overrides):
    values = {"company_id": "0201", "ref_no": str(ref_no), "doc_type": "D"} | overrides
    books.add(
        "ap_documents", posting_period=posting_period, doc_amount=doc_amount, **values
    )


def test_exclusion_reason_is_first_failing_rule(spark, books):
    cases = [
        ("window", {"created_at": None, "with_vat": 0}),
        ("vat", {"with_vat": None, "status_id": REJECTED}),
        ("status", {"status_id": None}),
        ("history", {"without": ["status_history", "invoices"]}),
        ("contract", {"subcontract_id": None}),
        ("allocation", {"centers": ["05154", None]}),
        ("invoice", {"invoice_id": None}),
        ("ap_document", {"without": ["ap_documents"]}),
        ("invoice_month", {"issued_at": "2019-12-31"}),
        ("accrued", {}),
    ]
    books.subcontract(1)
    for i, (_, overrides) in enumerate(cases):
        books.statement(i, **overrides)
    books.add("invoices", invoice_id=8, folio="never posted", issued_at="2020-03-01")
    books.add("statements", statement_id=9)

    outcomes = collect_tuples(controls.accrual_exclusion_reasons(spark, books.write()))

    assert sorted(outcomes) == [(i, outcome) for i, (outcome, _) in enumerate(cases)]


def test_duplicate_billing_flags_statements_within_seven_calendar_days_of_previous(
    spark, books
):
    timestamps = [
        "2019-12-01 00:00",
        "2019-12-08 23:59",
        "2019-12-16 00:00",
        "2019-12-16 00:00",
    ]
    for statement_id, created_at in enumerate(timestamps):
        books.statement(statement_id, created_at=created_at)
    books.statement(0, created_at="2019-12-02")

    duplicates = controls.duplicate_billing(spark, books.write())

    actual = collect_tuples(
        duplicates, "statement_id", "previous_statement_id", "days_apart"
    )
    assert sorted(actual) == [(1, 0, 7), (3, 2, 0)]


def test_outliers_exceed_ten_times_lower_median_and_require_five_statements(
    spark, books
):
    for statement_id, amount in enumerate([1, 1, 2, 3, 20, "20.0001", 0, -9]):
        books.statement(statement_id, amount=amount)
    for statement_id, amount in enumerate([1, 1, 1, 999], start=10):
        books.statement(statement_id, amount=amount, subcontract_id=2)

    outliers = controls.statement_amount_outliers(spark, books.write())

    assert collect_tuples(outliers) == [(5, 1, Decimal("20.0001"), 2, 6)]


def test_fx_rate_exceptions_use_nearest_contract_rate(spark, books):
    for rate in (10, 20, 0):
        books.subcontract(1, fx_rate=rate)
    for statement_id, rate in enumerate([5, 40, 0, 41, None]):
        books.statement(statement_id, fx_rate=rate)

    exceptions = controls.fx_rate_exceptions(spark, books.write())

    expected = [(2, 1, 0, 10, -1000), (3, 1, 41, 20, 2100), (4, 1, None, 10, None)]
    assert sorted(collect_tuples(exceptions)) == expected


def test_ap_amount_match_tolerates_difference_of_exactly_one(spark, books):
    for statement_id, posted_amount in enumerate([101, 99, "101.0001", None]):
        books.statement(statement_id, without=["ap_documents"])
        add_payable(books, statement_id, "202001", posted_amount)
        add_payable(books, statement_id, "202001", posted_amount)

    mismatches = controls.statement_ap_amount_match(spark, books.write())

    differences = dict(collect_tuples(mismatches, "folio", "difference"))
    assert differences == {"0201-2": Decimal("1.0001"), "0201-3": -100}


def test_flags_cutoff_errors_and_repeated_postings_in_later_periods(spark, books):
    books.statement(1, "2019-12-31 23:59:59")
    books.statement(2, "2020-01-01")
    for period, amount in [("201912", 7), ("202001", 2), ("202001", 2), ("202013", 5)]:
        add_payable(books, 1, period, amount)
    add_payable(books, 2, "201912")
    add_payable(books, 2, "201911", doc_type="A")
    folder = books.write()

    assert collect_multiset(
        controls.ap_posting_cutoff(spark, folder), "invoice_id", "finding"
    ) == {
        (1, "posted_late"): 1,
        (2, "posted_early"): 1,
    }
    repeated_postings = collect_tuples(controls.repeated_ap_postings(spark, folder))
    assert repeated_postings == [("0201-1", 2, "201912", "202001", 7, 2)]


def test_folio_near_matches_exclude_exact_matches(spark, books):
    for number, folio in enumerate(
        ["0201-001", "0201-02", "0201- 2", "0201-3", "0201-03"]
    ):
        books.add("invoices", invoice_id=number, folio=folio)
    for number in (1, 2, 3):
        add_payable(books, number, "201912")

    assert sorted(
        collect_tuples(controls.folio_near_matches(spark, books.write()))
    ) == [
        ("0201- 2", "0201-2", False),
        ("0201-001", "0201-1", True),
        ("0201-02", "0201-2", False),
    ]


def test_allocation_trace_counts_any_number_of_lines(spark, books):
    books.statement(1, without=["statements"])
    books.statement(2, without=["statement_lines"])
    books.statement(3, centers=[None])
    books.statement(4, centers=["05154", "05154 ", ""])
    books.statement(5)
    for line_id in range(200):
        books.add("statement_lines", statement_id=5, line_id=line_id)
        books.add(
            "line_allocations", statement_id=5, line_id=line_id * 3, cost_center="05150"
        )
    books.add("line_allocations", statement_id=5, line_id=200, cost_center="on no line")

    assert sorted(
        collect_tuples(controls.invoice_allocation_trace(spark, books.write()))
    ) == [
        (1, 0, 0, 0, 0, "no_statement"),
        (2, 1, 0, 0, 0, "no_line"),
        (3, 1, 1, 0, 0, "no_allocation"),
        (4, 1, 1, 1, 2, "complete"),
        (5, 1, 200, 68, 1, "partial"),
    ]


def test_retention_can_have_multiple_findings(spark, books):
    books.subcontract(1, status_id=CLOSED, returned_net=None, fx_rate=0)
    books.subcontract(2, status_id=CLOSED, returned_net=11)
    books.subcontract(3, retained_net=None, returned_net=0, fx_rate=None)

    assert sorted(
        collect_tuples(controls.retention_exceptions(spark, books.write()))
    ) == [
        (1, "closed_with_balance", 10),
        (1, "hidden_by_null", 10),
        (1, "hidden_by_rate", 10),
        (2, "over_returned", -1),
    ]


def test_fx_rate_exceptions_use_nearest_contract_rate_and_flag_null_rates(spark, books):
    for contract_rate in (1, 28_000, 0):
        books.subcontract(1, fx_rate=contract_rate)
    for statement_id, rate in enumerate([1, 2, 14_000, 750, 3, 0, None]):
        books.statement(statement_id, amount=1, fx_rate=rate)
    books.statement(9, subcontract_id=2, fx_rate=None)

    flagged = controls.fx_rate_exceptions(spark, books.write())

    assert sorted(
        collect_tuples(flagged, "statement_id", "contract_rate", "misstatement")
    ) == [
        (3, 28_000, -27_250),
        (4, 1, 2),
        (5, 1, -1),
        (6, 1, None),
    ]
