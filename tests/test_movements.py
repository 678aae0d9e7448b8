"""Tests for retention movements and payable cost attribution, using hand-computed examples."""

from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from closebook import analysis, controls
from tests.support import assert_result, connect_duckdb, collect_tuples


@pytest.fixture
def moved(books):
    """Write extracts where subcontract 1 has 10 withheld and 4 returned (only 3 by the cutoff)."""
    books.subcontract(1)
    books.subcontract(2, retained_net=None, returned_net=1, fx_rate=None)
    movements = [
        (1, 1, "2020-01-01", 9, None, "2020-01-01"),
        (1, 1, "2020-01-01", 2, None, "2020-04-01"),
        (2, 1, "2020-01-11", 8, 0, None),
        (2, 1, "2020-01-11", 8, 0, None),
        (3, 1, "2020-01-31 23:59:59", 0, 3, None),
        (4, 1, "2020-02-01", None, 1, None),
        (5, 9, "2020-01-05", None, 7, None),
        (6, 9, "2020-01-07", 6, 1, None),
        (7, None, None, 1, None, None),
    ]
    columns = (
        "movement_id",
        "subcontract_id",
        "moved_at",
        "withheld",
        "returned",
        "recorded_at",
    )
    for movement in movements:
        books.add("retention_movements", **dict(zip(columns, movement)))
    return books.write()


def test_balance_uses_corrected_movements_up_to_cutoff(spark, moved):
    assert_result(
        analysis.retention_balance_as_of(spark, moved),
        """subcontract_id bigint, company_id string, project_code string, fx_rate decimal(12,6),
        movement_count bigint, withheld_total decimal(38,4), returned_total decimal(38,4),
        net_balance decimal(38,4), balance decimal(38,10)""",
        [
            (1, "0201", "P1", 3, 3, 10, 3, 7, 21),
            (2, "0201", "P1", None, 0, 0, 0, 0, None),
        ],
    )


def test_releases_match_withholdings_fifo_including_later_withholdings(spark, moved):
    assert_result(
        analysis.retention_release_matching(spark, moved),
        """subcontract_id bigint, withholding_id bigint, release_id bigint, amount decimal(38,4),
        days_held int""",
        [
            (1, 1, 3, 2, 30),
            (1, 2, 3, 1, 20),
            (1, 2, None, 7, 20),
            (9, 6, 5, 5, -2),
            (9, None, 5, 2, None),
        ],
    )


def test_movement_gaps_report_unmatched_rows_from_both_sides(spark, moved):
    assert_result(
        controls.retention_movement_gaps(spark, moved),
        """subcontract_id bigint, retained_net decimal(19,4), returned_net decimal(19,4),
        side string, movement_count bigint, withheld_total decimal(38,4),
        returned_total decimal(38,4), withheld_difference decimal(38,4),
        returned_difference decimal(38,4)""",
        [
            (2, None, 1, "subcontract_only", 0, 0, 0, 0, 1),
            (9, None, None, "movements_only", 2, 6, 8, -6, -8),
            (None, None, None, "movements_only", 1, 1, 0, -1, 0),
        ],
    )


def test_payable_is_split_without_rounding_loss_or_left_unattributed(spark, books):
    books.subcontract(1)
    books.statement(1, centers=("A", "A", "B ", "C"), without=["ap_documents"])
    books.statement(2, fx_rate=0, without=["ap_documents"])
    for ref_no, amount in [("1", 100), ("1", 100), ("1", None), ("2", 5), (None, -2)]:
        books.add(
            "ap_documents",
            company_id="0201",
            ref_no=ref_no,
            doc_type="D",
            doc_amount=amount,
        )

    assert_result(
        analysis.payable_cost_attribution(spark, books.write()),
        """company_id string, project_code string, cost_item string, posting_period string,
        document_count bigint, payable_cost decimal(38,4)""",
        [
            ("0201", "P1", "A", None, 1, Decimal("33.3333")),
            ("0201", "P1", "B", None, 1, Decimal("33.3333")),
            ("0201", "P1", "C", None, 1, Decimal("33.3334")),
            ("0201", None, None, None, 2, 3),
        ],
    )


def test_attributed_costs_match_exact_fractions_within_rounding_tolerance(
    spark, test_data
):
    input_dir = str(test_data / "sf0.01")
    conn = connect_duckdb(input_dir)
    weights = defaultdict(dict)
    for folio, project, item, weight in conn.sql(
        """SELECT folio, project, rtrim(cost_center), sum(allocated_amount * fx_rate) AS weight
           FROM (SELECT DISTINCT rtrim(folio) AS folio, statement_id, statements.fx_rate,
                        rtrim(project_code) AS project
                 FROM invoices JOIN statements USING (invoice_id)
                 JOIN subcontracts USING (subcontract_id) JOIN org_units USING (org_id))
           JOIN (SELECT DISTINCT * FROM line_allocations) USING (statement_id)
           WHERE folio IS NOT NULL AND project IS NOT NULL AND cost_center IS NOT NULL
           GROUP BY ALL HAVING weight > 0"""
    ).fetchall():
        weights[folio][project, item] = Fraction(weight)
    exact_costs = Counter()
    document_counts = Counter()
    for folio, company, period, amount in conn.sql(
        """SELECT rtrim(company_id || '-' || ref_no), rtrim(company_id), posting_period, doc_amount
           FROM (SELECT DISTINCT * FROM ap_documents)
           WHERE rtrim(doc_type) = 'D' AND doc_amount IS NOT NULL"""
    ).fetchall():
        item_weights = weights[folio] or {(None, None): 1}
        for item, weight in item_weights.items():
            exact_costs[company, *item, period] += (
                Fraction(amount) * weight / sum(item_weights.values())
            )
            document_counts[company, *item, period] += 1

    actual = {
        row[:4]: row[4:]
        for row in collect_tuples(analysis.payable_cost_attribution(spark, input_dir))
    }

    assert {key: count for key, (count, _) in actual.items()} == document_counts
    assert all(
        abs(Fraction(cost) - exact_costs[key]) * 10_000 < n
        for key, (n, cost) in actual.items()
    )
    assert sum(Fraction(cost) for _, cost in actual.values()) == sum(
        exact_costs.values()
    )
