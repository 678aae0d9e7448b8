"""Compare sketch-based estimates with exact results."""

import numpy as np

from closebook import VersionedTable, analysis
from closebook.analysis.sketches import estimate_statements_between
from tests.support import connect_duckdb, collect_tuples


def test_approx_quantiles_are_within_rank_error_tolerance(spark, test_data):
    folder = str(test_data / "sf0.1")
    amounts_query = connect_duckdb(folder).sql(
        """SELECT coalesce(period, 'all'), list(product::DOUBLE)
           FROM (SELECT DISTINCT statement_id, strftime(created_at, '%Y%m') AS period,
                        amount * fx_rate AS product
                 FROM statements)
           WHERE period IS NOT NULL AND product IS NOT NULL
           GROUP BY ROLLUP (period)"""
    )
    amounts = {period: np.array(values) for period, values in amounts_query.fetchall()}

    rows = collect_tuples(analysis.approx_amount_quantiles(spark, folder))

    assert sorted(row[:2] for row in rows) == sorted(
        (p, len(a)) for p, a in amounts.items()
    )
    for period, _, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            is_equal = np.isclose(amounts[period], estimate, rtol=1e-12)
            fraction_below = np.mean((amounts[period] < estimate) & ~is_equal)
            assert (
                is_equal.any()
                and fraction_below <= quantile + 0.002
                and fraction_below + is_equal.mean() >= quantile - 0.002
            )


def test_approx_quantiles_are_exact_for_small_edge_case_inputs(spark, books):
    assert analysis.approx_amount_quantiles(spark, books.write()).isEmpty()
    for statement_id, amount in enumerate([-5, 0, 7, None]):
        books.statement(statement_id, amount=amount)
        books.statement(statement_id, amount=amount)
    books.statement(9, created_at=None)

    rows = collect_tuples(analysis.approx_amount_quantiles(spark, books.write()))

    assert sorted(rows) == [("201912", 3, 0.0, 7.0, 7.0), ("all", 3, 0.0, 7.0, 7.0)]


def test_approx_statement_counts_are_within_four_percent(spark, test_data):
    folder = str(test_data / "sf0.1")
    counts_query = connect_duckdb(folder).sql(
        """SELECT rtrim(cost_center, ' '), period, count(DISTINCT statement_id)
           FROM line_allocations JOIN statements USING (statement_id),
                unnest([strftime(created_at, '%Y%m'), strftime(created_at, '%Y'), 'all']) t(period)
           WHERE cost_center IS NOT NULL AND created_at IS NOT NULL
           GROUP BY ALL"""
    )
    exact_counts = {row[:2]: row[2] for row in counts_query.fetchall()}

    rows = collect_tuples(analysis.approx_cost_center_statements(spark, folder))

    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    assert all(
        abs(row[2] - exact_counts[row[:2]]) <= max(1, 0.04 * exact_counts[row[:2]])
        for row in rows
    )


def test_saved_sketches_merge_across_periods_without_double_counting(
    spark, books, target
):
    for statement_id, month in [(1, 1), (1, 2), (2, 2), (3, 3), (4, 4)]:
        books.statement(
            statement_id,
            created_at=f"2019-{month:02}-01",
            centers=["05150", "05150 ", None],
        )
    books.statement(5, created_at=None)
    analysis.approx_cost_center_statements(spark, books.write(), target)

    quarter_df = estimate_statements_between(
        VersionedTable(spark, target).read(), "201901", "201903"
    )

    assert collect_tuples(quarter_df) == [("05150", 3)]
