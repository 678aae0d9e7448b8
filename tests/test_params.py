import json
from datetime import date, datetime

import pytest

from closebook import CloseParams


@pytest.mark.parametrize(
    "values",
    [
        {"period": "2019-12"},
        {"period": "201913"},
        {"period": "201912\n"},
        {"period": 201912},
        {"period_from": "202003"},
        {"cutoff": "2020-01-31"},
        {"cutoff": datetime(2020, 1, 31, 12)},
        {"companies": ()},
        {"companies": "0201"},
        {"companies": (201,)},
        {"accrual_statuses": (" ",)},
        {"retention_statuses": []},
        {"ap_doc_type": ""},
        {"excluded_cost_centers": (None,)},
        {"with_vat": 2},
        {"with_vat": True},
        {"legal_name": ""},
        {"ap_posting_period": "20202"},
        {"invoiced_from": "01/02/2020"},
        {"project_status": "1"},
    ],
    ids=str,
)
def test_invalid_params_are_rejected(values):
    with pytest.raises(ValueError):
        CloseParams(**values)


def test_list_params_are_trimmed_and_deduplicated():
    assert CloseParams(companies=["0202", "0201 ", "0201"]).companies == (
        "0202",
        "0201",
    )


def test_window_narrows_to_closing_month():
    params = CloseParams(period="202002")

    assert len(params.window) == 26
    assert params.closing_month_only().window == ["202002"]
    assert params.closing_day == date(2020, 2, 29)


def test_for_period_derives_dates_unless_overridden():
    params = CloseParams.for_period("202401", period_from="202301")

    assert CloseParams.for_period("201912") == CloseParams()
    assert (params.period_from, params.period_to) == ("202301", "202403")
    assert params.cutoff == date(2024, 2, 29)


def test_closing_month_outside_window_is_rejected():
    with pytest.raises(ValueError, match="outside the creation window"):
        CloseParams(period="202003").closing_month_only()


def test_accrual_rules_round_trip_through_json_and_ignore_period_range():
    rules = CloseParams(invoiced_from=date(2020, 2, 1)).accrual_rules

    assert json.loads(json.dumps(rules)) == rules
    assert CloseParams(period_to="201812").accrual_rules == CloseParams().accrual_rules
