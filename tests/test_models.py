"""Test model accuracy on held-out data and check for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook import Extracts, models
from closebook.definitions import expand_definitions
from tests.support import assert_matches_sql, connect_duckdb, collect_tuples

LAG_EXAMPLES_SQL = """
    SELECT statement_id, created_at, date_diff('month', created_at, issued_at) <> 0 AS other_month,
           (issued_at::DATE - created_at::DATE)::INTEGER AS lag_days
    FROM {invoiced_statements}
"""
SCORED_EXAMPLES_SQL = f"FROM ({LAG_EXAMPLES_SQL}) WHERE created_at >= '2019-10-01' AND created_at < '2020-01-01'"


@pytest.fixture(scope="module")
def large(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def small(test_data):
    return str(test_data / "sf0.01")


def test_late_invoice_risk_separates_late_from_on_time_invoices(spark, large):
    result = models.late_invoice_risk(spark, large)
    labels_sql = expand_definitions(
        f"SELECT statement_id, other_month {SCORED_EXAMPLES_SQL}"
    )
    assert_matches_sql(result.drop("probability"), labels_sql, large)

    scored = result.toPandas()
    n_late = scored.other_month.sum()
    n_on_time = (~scored.other_month).sum()
    rank_sum = scored.probability.rank()[scored.other_month].sum()
    assert (rank_sum - n_late * (n_late + 1) / 2) / (n_late * n_on_time) > 0.9
    assert scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(
        scored.other_month.mean(), abs=0.03
    )


def test_invoice_lag_estimate_beats_median_baseline(spark, large):
    result = models.invoice_lag_estimate(spark, large)
    labels_sql = expand_definitions(
        f"SELECT statement_id, lag_days {SCORED_EXAMPLES_SQL}"
    )
    assert_matches_sql(result.drop("predicted_days"), labels_sql, large)

    scored = result.toPandas()
    baseline_sql = f"SELECT median(lag_days) FROM ({LAG_EXAMPLES_SQL}) WHERE created_at < '2019-10-01'"
    [(median,)] = connect_duckdb(large).sql(expand_definitions(baseline_sql)).fetchall()
    mae = (scored.predicted_days - scored.lag_days).abs().mean()
    assert mae < 0.8 * (scored.lag_days - median).abs().mean()


def test_lag_predictions_avoid_label_leakage_and_handle_missing_data(spark, books):
    books.subcontract(1)
    books.subcontract(2, vendor_tax_id="V.2")
    books.subcontract(3, vendor_tax_id="V2 ")
    for statement_id, subcontract_id in enumerate([1, 3, 999, None], start=10):
        books.statement(statement_id, subcontract_id=subcontract_id, amount=None)
    untrained = models.late_invoice_risk(spark, books.write()).toPandas()
    assert len(untrained) == 4 and untrained.probability.between(0, 1).all()
    books.statement(1, "2019-05-03", created_at="2019-05-01")
    books.statement(2, "2019-07-01", created_at="2019-05-01", subcontract_id=2)

    def get_predictions():
        estimates = models.invoice_lag_estimate(spark, books.write())
        return dict(collect_tuples(estimates, "statement_id", "predicted_days"))

    before = get_predictions()
    for invoice in books.rows["invoices"][:4]:
        invoice["issued_at"] = "2019-01-01"

    assert get_predictions() == pytest.approx(before)
    assert before[10] < before[12] == before[13] < before[11]


def test_cost_center_suggestions_are_accurate_without_label_leakage(spark, small):
    tables = Extracts.from_folder(spark, small)
    result = models.cost_center_suggestions(spark, tables)
    suggestions = {row[:2]: row[2:] for row in collect_tuples(result)}
    lines = connect_duckdb(small).sql(
        """SELECT statement_id, line_id, list_distinct(list(rtrim(cost_center, ' ')))
           FROM statement_lines
           JOIN statements USING (statement_id)
           LEFT JOIN line_allocations USING (statement_id, line_id)
           GROUP BY ALL
           HAVING min(created_at) >= '2019-12-01'"""
    )
    labels = {row[:2]: row[2] for row in lines.fetchall()}

    assert {line: row[0] for line, row in suggestions.items()} == {
        line: bool(centers) for line, centers in labels.items()
    }
    assert (
        np.mean(
            [
                suggestions[line][1] in centers
                for line, centers in labels.items()
                if centers
            ]
        )
        > 0.72
    )

    masked_tables = tables.replace(
        line_allocations=tables.line_allocations.where(
            ~F.col("statement_id").isin({line[0] for line in labels})
        ),
        statement_lines=tables.statement_lines.withColumn(
            "description", F.upper("description")
        ),
    )
    assert {
        row[:2]: row[3]
        for row in collect_tuples(models.cost_center_suggestions(spark, masked_tables))
    } == {line: row[1] for line, row in suggestions.items()}


def test_suggests_cost_center_for_line_without_known_tokens(spark, books):
    books.statement(1, subcontract_id=None, centers=())
    books.add("statement_lines", statement_id=1, line_id=2, description="")
    books.add(
        "statement_lines", statement_id=1, line_id=3, description="x " * 3000 + "GRÚA"
    )

    def get_suggestions():
        suggestions = models.cost_center_suggestions(spark, books.write())
        return dict(collect_tuples(suggestions, "line_id", "suggested_center"))

    assert get_suggestions() == {1: None, 2: None, 3: None}
    for statement_id in range(2, 12):
        center = "05800 " if statement_id < 6 else "05150"
        books.statement(statement_id, created_at="2019-11-30", centers=[center, None])
        books.rows["statement_lines"][-1]["description"] = (
            "grúa" if statement_id < 6 else None
        )
    assert get_suggestions() == {1: "05150", 2: "05150", 3: "05800"}


def test_suggestions_use_all_descriptions_of_duplicate_line(spark, books):
    for statement_id in range(2, 12):
        center = "05800" if statement_id < 6 else "05150"
        books.statement(statement_id, created_at="2019-11-30", centers=[center])
        books.rows["statement_lines"][-1]["description"] = (
            "grúa" if statement_id < 6 else None
        )
    books.statement(1, without=["statement_lines"])
    for description in ("grúa", "varios"):
        books.add("statement_lines", statement_id=1, line_id=1, description=description)

    assert collect_tuples(models.cost_center_suggestions(spark, books.write())) == [
        (1, 1, True, "05800")
    ]


def test_forecast_beats_last_month_baseline_without_lookahead(spark, large):
    tables = Extracts.from_folder(spark, large)
    result = models.project_cost_forecast(spark, tables)
    costs_sql = """
        SELECT rtrim(project_code, ' ') AS project_code,
               coalesce(sum(booked_cost) FILTER (posting_period = '201912'), 0) AS last_cost,
               coalesce(sum(booked_cost) FILTER (posting_period = '202001'), 0) AS actual_cost
        FROM ledger WHERE project_code IS NOT NULL
        GROUP BY ALL HAVING bool_or(posting_period = '201912')"""
    assert_matches_sql(result.drop("forecast_cost"), costs_sql, large)

    scored = result.toPandas().set_index("project_code").astype(float)
    total_abs_error = (scored.forecast_cost - scored.actual_cost).abs().sum()
    assert np.isfinite(scored.forecast_cost).all()
    assert total_abs_error < 0.95 * (scored.last_cost - scored.actual_cost).abs().sum()

    history = tables.replace(ledger=tables.ledger.where("posting_period <= '201912'"))
    history_only_forecast = collect_tuples(
        models.project_cost_forecast(spark, history), "project_code", "forecast_cost"
    )
    assert dict(history_only_forecast) == scored.forecast_cost.to_dict()


def test_forecast_equals_last_cost_for_project_without_history(spark, books):
    books.booking("05150", booked_cost=40)
    books.booking("05150", project_code="P2", booked_cost=None)
    books.booking("05150", "2019-11", booked_cost=999)

    forecast = models.project_cost_forecast(spark, books.write())

    assert sorted(collect_tuples(forecast)) == [("P1", 40, 0, 40.0), ("P2", 0, 0, 0.0)]


def test_forecast_reflects_cost_drop_in_latest_month(spark, books):
    for item in range(10):
        books.booking(str(item), "201910", booked_cost=100)
        books.booking(str(item), "201911", booked_cost=100)
    books.booking("0", booked_cost=100)

    def get_forecast():
        return collect_tuples(
            models.project_cost_forecast(spark, books.write()), "forecast_cost"
        )[0][0]

    before = get_forecast()
    books.rows["ledger"][-1]["booked_cost"] = 10

    assert get_forecast() < before < 500


def test_five_segments_explain_most_vendor_variance(spark, large):
    result = models.vendor_segments(spark, large)
    profiles_sql = """
        SELECT vendor_tax_id, count(*) AS entry_count, avg(product) AS mean_amount,
               avg(days) AS mean_lag_days
        FROM (SELECT DISTINCT rtrim(vendor_tax_id, ' ') AS vendor_tax_id, statement_id,
                     amount * statements.fx_rate AS product,
                     issued_at::DATE - created_at::DATE AS days
              FROM statements
              JOIN invoices USING (invoice_id)
              JOIN subcontracts USING (subcontract_id))
        WHERE product > 0 AND days IS NOT NULL AND vendor_tax_id IS NOT NULL
        GROUP BY ALL"""
    vendors = result.toPandas().set_index("vendor_tax_id").sort_index()
    expected = (
        connect_duckdb(large)
        .sql(profiles_sql)
        .df()
        .set_index("vendor_tax_id")
        .sort_index()
    )
    assert list(vendors.index) == list(expected.index)
    np.testing.assert_allclose(vendors[expected.columns], expected, rtol=1e-12)

    features = np.log(vendors[["entry_count", "mean_amount"]]).join(
        vendors.mean_lag_days
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(vendors.segment).transform("mean")
    assert set(vendors.segment) == set(range(5))
    assert (residuals**2).sum().sum() < 0.45 * (features**2).sum().sum()


def test_segmentation_handles_few_or_identical_vendors(spark, books):
    def get_segments():
        result = models.vendor_segments(spark, books.write())
        return dict(collect_tuples(result, "vendor_tax_id", "segment"))

    def add_vendor(vendor_id, amount):
        books.subcontract(vendor_id, vendor_tax_id=f"V{vendor_id}")
        books.statement(vendor_id, subcontract_id=vendor_id, amount=amount)

    add_vendor(0, amount=-5)
    assert get_segments() == {}
    add_vendor(1, amount=10)
    add_vendor(2, amount=10)
    assert get_segments() == {"V1": 0, "V2": 0}
    add_vendor(3, amount=9000)
    segments = get_segments()
    assert segments["V1"] == segments["V2"] != segments["V3"]
