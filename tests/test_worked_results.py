"""Check job outputs on a small accounting dataset against hand-computed rows and column types."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from closebook.cli import JOBS
from tests.books import APPROVED, CLOSED, PAID, REJECTED, WAITING, ExtractsBuilder
from tests.support import assert_result

P1, P2 = ("0201", "P1"), ("0202", "P2")
PROJECT_DDL = "company_id string, project_code string"
VENDOR_DDL = "company_id string, vendor_tax_id string"
MONEY = "decimal(38,4)"
CONVERTED = "decimal(32,10)"
TOTAL = "decimal(38,10)"


def write_example_extracts(builder):
    """Write the sample extracts shared by these tests.

    Statements 1, 2 and 3 accrue 200, 50 and 30. Statement 4 has no invoice, and statement 5 has
    no history record for its current status.
    """
    builder.project(2, "P2", company_id="0202")
    builder.project(3, "P3", company_id="0310")
    builder.add("contract_origins", origin_id=2, vendor_name="Idle")
    builder.subcontract(1, vat_flag="0 ")
    builder.subcontract(
        2, org_id=2, vendor_tax_id="V2 ", status_id=CLOSED, retained_net=3
    )
    builder.subcontract(3, origin_id=9, retained_net=None)
    builder.statement(1, fx_rate=2, centers=("A", "A", "B ", "05154"))
    builder.statement(
        2, created_at="2019-11-05", amount=50, centers=["A"], status_id=PAID
    )
    builder.statement(
        3, "2019-09-30", subcontract_id=2, created_at="2019-10-01", amount=30
    )
    billing_tables = ["invoices", "ap_documents"]
    builder.statement(
        4, amount=1, invoice_id=None, centers=["A"], without=billing_tables
    )
    late_fields = {"created_at": "2020-03-01", "with_vat": 0, "status_id": REJECTED}
    builder.statement(
        5, "2020-03-02", (), ["status_history", "ap_documents"], **late_fields
    )
    builder.add("statements", **builder.rows["statements"][0])
    builder.add(
        "status_history", statement_id=5, status_id=WAITING, changed_at="2020-03-01"
    )
    ap_fields = {
        "company_id": "0201",
        "doc_type": "D ",
        "posting_period": "202001",
        "doc_amount": 200,
    }
    builder.add("ap_documents", ref_no="1", **ap_fields)
    builder.add("ap_documents", ref_no="1", **ap_fields)
    builder.add("ap_documents", ref_no="77", **ap_fields)
    builder.add("ap_documents", company_id="0201", doc_type="P")
    builder.booking("A ", booked_cost=10)
    builder.booking("C", period="201910", booked_cost=20)
    builder.booking("A", "201910", "201910", booked_cost=5)
    builder.booking("A", "2019-12", project_code=None, booked_cost=None)
    return builder.write()


EXPECTED_FULL_RESULTS = {
    "accrual_aging": (
        f"""{VENDOR_DDL}, statement_count bigint, oldest_period string, age_0 {TOTAL}, age_1 {TOTAL},
        age_2 {TOTAL}, age_3_plus {TOTAL}, open_total {TOTAL}""",
        [("0201", "V1", 2, "201911", 200, 50, 0, 0, 250)],
    ),
    "accrual_subtotals": (
        f"""group_level string, {PROJECT_DDL}, cost_center string, statement_count bigint,
        accrued {TOTAL}""",
        [
            ("cost_center", *P1, "A", 1, 200),
            ("cost_center", *P1, "B", 1, 200),
            ("project", *P1, None, 1, 200),
            ("company", "0201", None, None, 1, 200),
            ("total", None, None, None, 1, 200),
        ],
    ),
    "top_accrued_vendors": (
        f"""company_id string, created_period string, vendor_rank int, vendor_tax_id string,
        statement_count bigint, accrued {TOTAL}""",
        [
            ("0201", "201912", 1, "V1", 1, 200),
            ("0201", "201911", 1, "V1", 1, 50),
            ("0202", "201910", 1, "V2", 1, 30),
        ],
    ),
    "vendor_exposure": (
        f"{VENDOR_DDL}, accrued {TOTAL}, retention_balance {TOTAL}, exposure {TOTAL}",
        [("0201", "V1", 250, 18, 268), ("0202", "V2", 0, -3, -3)],
    ),
    "uninvoiced_statements": (
        f"""statement_id bigint, {PROJECT_DDL}, vendor_tax_id string, created_date date, age_days int,
        converted_amount {CONVERTED}""",
        [(4, *P1, "V1", date(2019, 12, 10), 21, 1)],
    ),
    "contract_statement_statuses": (
        f"""contract_status string, statement_status string, subcontract_count bigint,
        statement_count bigint, converted_total {TOTAL}""",
        [
            ("Vigente", "Aprobado", 1, 2, 201),
            ("Vigente", "Pagado", 1, 1, 50),
            ("Vigente", "Rechazado", 1, 1, 100),
            ("Cerrado", "Aprobado", 1, 1, 30),
        ],
    ),
    "invoice_lag_triangle": (
        "created_period string, lag_months int, statement_count bigint, cumulative_share double",
        [
            ("201912", 1, 1, 1),
            ("201911", 2, 1, 1),
            ("201910", -1, 1, 1),
            ("202003", 0, 1, 1),
        ],
    ),
    "ledger_period_shifts": (
        f"""company_id string, posting_period string, shift_months int, ledger_rows bigint,
        booked_total {MONEY}""",
        [
            ("0201", "201912", 0, 1, 10),
            ("0201", "201912", 2, 1, 20),
            ("0201", "201910", 0, 1, 5),
            ("0201", "2019-12", None, 1, 0),
        ],
    ),
    "project_cost_to_date": (
        f"""{PROJECT_DDL}, period string, booked {MONEY}, booked_to_date {MONEY}, accrued {TOTAL},
        accrued_change {TOTAL}""",
        [
            (*P1, "201910", 5, 5, 0, 0),
            (*P1, "201911", 0, 5, 50, 50),
            (*P1, "201912", 30, 35, 200, 150),
            (*P2, "201910", 0, 0, 30, 30),
        ],
    ),
    "retention_balances": (
        f"""{PROJECT_DDL}, subcontract_count bigint, retained_total {TOTAL}, returned_total {TOTAL},
        balance {TOTAL}""",
        [(*P1, 1, 30, 12, 18), (*P2, 1, 9, 12, -3)],
    ),
    "retention_share_of_billing": (
        f"""subcontract_id bigint, retained_net decimal(19,4), statement_count bigint,
        billed {MONEY}, retained_share double""",
        [(1, 10, 3, 151, 10 / 151), (2, 3, 1, 30, 0.1), (3, None, 0, 0, None)],
    ),
    "org_tree_retentions": (
        f"org_id bigint, node_count bigint, item_count bigint, balance_total {TOTAL}",
        [(1, 1, 1, 18), (2, 1, 1, -3), (3, 1, 0, 0), (100, 1, 0, 0)],
    ),
    "allocation_amount_check": (
        f"""statement_id bigint, amount decimal(19,4), allocations bigint, allocated_total {MONEY},
        difference {MONEY}""",
        [(1, 100, 3, 3, 97), (2, 50, 1, 1, 49), (3, 30, 1, 1, 29), (5, 100, 0, 0, 100)],
    ),
    "broken_links": (
        """child_table string, child_column string, child_rows bigint, null_rows bigint,
        orphan_rows bigint, orphan_keys bigint""",
        [
            ("statements", "subcontract_id", 6, 0, 0, 0),
            ("statements", "status_id", 6, 0, 0, 0),
            ("statements", "invoice_id", 6, 1, 0, 0),
            ("statement_lines", "statement_id", 5, 0, 0, 0),
            ("status_history", "statement_id", 5, 0, 0, 0),
            ("line_allocations", "line_id", 7, 0, 0, 0),
            ("subcontracts", "origin_id", 3, 0, 1, 1),
            ("subcontracts", "status_id", 3, 0, 0, 0),
            ("subcontracts", "org_id", 3, 0, 0, 0),
            ("subcontracts", "buyer_tax_id", 3, 0, 0, 0),
            ("org_units", "project_code", 4, 1, 0, 0),
            ("ledger", "project_code", 4, 1, 0, 0),
        ],
    ),
    "invoice_ap_match": (
        f"""folio string, side string, invoice_count bigint, document_count bigint,
        posted_total {MONEY}""",
        [
            ("0201-1", "both", 1, 2, 200),
            ("0201-2", "both", 1, 1, 0),
            ("0201-3", "both", 1, 1, 0),
            ("0201-5", "invoice_only", 1, 0, 0),
            ("0201-77", "ap_only", 0, 1, 200),
        ],
    ),
    "ledger_accrual_gaps": (
        f"""{PROJECT_DDL}, cost_item string, side string, accrual_rows bigint, ledger_rows bigint,
        accrual_total {TOTAL}, booked_total {MONEY}""",
        [
            (*P1, "A", "both", 1, 1, 200, 10),
            (*P1, "B", "accrual_only", 1, 0, 200, 0),
            (*P1, "C", "ledger_only", 0, 1, 0, 20),
        ],
    ),
    "ledger_retention_gaps": (
        f"""{PROJECT_DDL}, period string, retention_rows bigint, balance {TOTAL},
        project_in_ledger boolean""",
        [(*P1, "201911", 1, 18, True), (*P2, "201910", 1, -3, False)],
    ),
    "line_cost_centers": (
        f"""statement_id bigint, line_id bigint, cost_center string, allocations bigint,
        allocated_total {MONEY}""",
        [
            *[(1, 1, center, 1, 1) for center in ("A", "B", "05154")],
            *[
                (2, 1, "A", 1, 1),
                (3, 1, "05150", 1, 1),
                (4, 1, "A", 1, 1),
                (5, 1, None, 0, 0),
            ],
        ],
    ),
    "origin_subcontracts": (
        """origin_id bigint, vendor_name string, subcontract_id bigint, contract_no string,
        contract_seq string, vendor_tax_id string""",
        [
            (1, "Vendor One", 1, "SC-1", None, "V1"),
            (1, "Vendor One", 2, "SC-2", None, "V2"),
            (2, "Idle", None, None, None, None),
        ],
    ),
    "source_key_audit": (
        """table_name string, row_count bigint, distinct_rows bigint, null_key_rows bigint,
        key_count bigint, conflicting_keys bigint, max_key_rows bigint""",
        [
            ("statements", 6, 5, 0, 5, 0, 2),
            ("invoices", 4, 4, 0, 4, 0, 1),
            ("subcontracts", 3, 3, 0, 3, 0, 1),
            ("contract_origins", 2, 2, 0, 2, 0, 1),
            ("org_units", 4, 4, 0, 4, 0, 1),
            ("statuses", 11, 11, 0, 11, 0, 1),
            ("projects", 3, 3, 0, 3, 0, 1),
            ("statement_lines", 5, 5, 0, 5, 0, 1),
            ("ledger", 4, 4, 1, 3, 0, 1),
        ],
    ),
    "status_history_gaps": (
        """statement_id bigint, status_id bigint, last_status_id bigint,
        last_changed_at timestamp_ntz""",
        [(5, REJECTED, WAITING, datetime(2020, 3, 1))],
    ),
}


def to_single_column_rows(*values):
    return [(value,) for value in values]


def make_statement_rows(first_value, *other_values):
    """Return (statement_id, value) rows with ids starting at 1, duplicating the first row."""
    return [(1, first_value), *enumerate([first_value, *other_values], start=1)]


STATEMENT_DDL = "statement_id bigint"
CHARGES = [(1, "A"), (1, "B"), (1, "05154"), (2, "A"), (3, "05150"), (4, "A")]
ACCRUED_ROWS = [("EP-1", "A"), ("EP-1", "B"), ("EP-2", "A"), ("EP-3", "05150")]
POSTED_ROWS = [("EP-1", "A", "202001"), ("EP-1", "B", "202001")]
POSTING_SCHEMA = "statement_no string, cost_center string, ap_posting_period string"
STATEMENT_NUMBER_ROWS = to_single_column_rows(
    *["0201-1"] * 3, "0201-2", "0201-3", "0201-77"
)
CREATION_DATES = ["20191210", "20191105", "20191001", "20191210", "20200301"]
DISTINGUISHING_COLUMNS = {
    "accruals_with_ap_period": (
        POSTING_SCHEMA,
        [*POSTED_ROWS, ("EP-1", "A", None), ("EP-1", "B", None)],
    ),
    "accrual_postings": (
        POSTING_SCHEMA,
        [*POSTED_ROWS, *[(*row, None) for row in ACCRUED_ROWS]],
    ),
    "accrued_statement_details": (
        "statement_no string, cost_center string",
        ACCRUED_ROWS,
    ),
    "accruing_charges": (
        "cost_center string",
        to_single_column_rows("A", "A", "B", "A", "05150", "A"),
    ),
    "accruing_statements": (
        f"{STATEMENT_DDL}, status_id bigint",
        make_statement_rows(APPROVED, PAID, APPROVED, APPROVED),
    ),
    "allocation_paths": (f"{STATEMENT_DDL}, cost_center string", CHARGES[:-1]),
    "charged_cost_centers": (f"{STATEMENT_DDL}, cost_center string", CHARGES),
    "closing_ledger_rows": (
        "cost_item string, booked_cost decimal(19,4)",
        [("A ", 10), ("C", 20)],
    ),
    "closing_month_statements": (STATEMENT_DDL, to_single_column_rows(1, 1, 4)),
    "converted_amounts": (
        f"{STATEMENT_DDL}, converted_amount {CONVERTED}",
        make_statement_rows(200, 50, 30, 1, 100),
    ),
    "creation_day_stamps": (
        f"{STATEMENT_DDL}, created_day string",
        make_statement_rows(*CREATION_DATES),
    ),
    "creation_periods": (
        f"{STATEMENT_DDL}, created_period string",
        make_statement_rows("201912", "201911", "201910", "201912", "202003"),
    ),
    "creation_years_and_months": (
        "created_year string, created_month string",
        [*[("2019", "12")] * 3, ("2019", "11"), ("2019", "10"), ("2020", "03")],
    ),
    "invoice_payables": (
        "invoice_id bigint, doc_type string, posting_period string",
        [(1, "D", "202001"), (1, "D", None), (2, "D", None), (3, "D", None)],
    ),
    "invoice_periods": (
        "invoice_period string",
        to_single_column_rows("202001", "202001", "201909", "202003"),
    ),
    "invoice_postings": ("folio string", STATEMENT_NUMBER_ROWS),
    "invoices_with_statements": (
        f"invoice_id bigint, {STATEMENT_DDL}",
        [(n, n) for n in (1, 2, 3, 5)],
    ),
    "ledger_by_project": (
        "project_code string",
        to_single_column_rows(None, "P1", "P1", "P1"),
    ),
    "lines_with_allocations": (
        f"{STATEMENT_DDL}, cost_center string",
        [*CHARGES, (5, None)],
    ),
    "logged_status_changes": (STATEMENT_DDL, to_single_column_rows(1, 1, 2, 3, 4)),
    "other_month_invoices": (
        f"{STATEMENT_DDL}, invoice_period string",
        make_statement_rows("202001", "202001", "201909"),
    ),
    "payable_folios": ("folio string", [*STATEMENT_NUMBER_ROWS, (None,)]),
    "payables_listing": (
        "doc_type string",
        to_single_column_rows(*["D", "D "] * 3, "P"),
    ),
    "payables_with_folio": ("folio string", [*STATEMENT_NUMBER_ROWS, (None,)]),
    "project_listing": (PROJECT_DDL, [P1, P2, ("0310", "P3")]),
    "projects_by_unit": (
        "org_id bigint, project_name string",
        [(1, "Site P1"), (2, "Site P2")],
    ),
    "reporting_company_projects": (PROJECT_DDL, [P1, P2]),
    "staged_retentions": (
        f"contract_no string, period string, retained_amount {CONVERTED}",
        [("SC-1", "201912", 30), ("SC-1", "201911", 30), ("SC-2", "201910", 9)],
    ),
    "statement_and_contract_statuses": (
        f"{STATEMENT_DDL}, contract_status string",
        make_statement_rows("Vigente", "Vigente", "Cerrado", "Vigente", "Vigente"),
    ),
    "statement_dates": (
        f"{STATEMENT_DDL}, created_date date",
        make_statement_rows(*map(date.fromisoformat, CREATION_DATES)),
    ),
    "statement_headers": (
        f"converted_amount {CONVERTED}",
        to_single_column_rows(200, 200, 50, 30, 1, 100),
    ),
    "statement_parties": (
        f"{STATEMENT_DDL}, project_code string",
        make_statement_rows("P1", "P1", "P2", "P1", "P1"),
    ),
    "statements_by_cutoff": (STATEMENT_DDL, to_single_column_rows(1, 1, 2, 3, 4)),
    "statements_with_vat": (STATEMENT_DDL, to_single_column_rows(1, 1, 2, 3, 4)),
    "subcontract_balances": (
        "subcontract_id bigint, balance decimal(33,10)",
        [(1, 18), (2, -3), (3, None)],
    ),
    "subcontracts_across_databases": (
        f"subcontract_id bigint, {PROJECT_DDL}",
        [(1, *P1), (2, *P2)],
    ),
    "supported_statements": (STATEMENT_DDL, to_single_column_rows(1, 1, 2, 3)),
    "unit_projects": (
        "org_id bigint, company_id string",
        [(1, "0201"), (2, "0202"), (3, "0310")],
    ),
    "unsettled_retentions": ("subcontract_id bigint", to_single_column_rows(1, 2)),
    "vat_withholding": (
        "vat_flag string, withholds_vat string",
        [("0 ", "SI"), (None, "NO"), (None, "NO")],
    ),
    "window_statements": (STATEMENT_DDL, to_single_column_rows(1, 1, 2, 3, 4)),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_example_extracts(ExtractsBuilder(tmp_path_factory.mktemp("worked")))


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently, since each small job uses only one core."""

    def assert_job_result(job_name):
        result_df = JOBS[job_name](spark.newSession(), folder)
        schema, expected_rows = (EXPECTED_FULL_RESULTS | DISTINGUISHING_COLUMNS)[
            job_name
        ]
        assert_result(
            result_df,
            schema,
            expected_rows,
            among_others=job_name in DISTINGUISHING_COLUMNS,
        )

    selected = [
        test for test in request.session.items if test.function is test_worked_result
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(assert_job_result, test.callspec.params["name"])
        for test in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS | DISTINGUISHING_COLUMNS)
def test_worked_result(comparisons, request, name):
    comparisons[request.node.name].result()
