from datetime import date
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebook.functions import codes, money, periods
from closebook.functions.findings import true_condition_names
from tests.support import make_df, settings, collect_tuples


def evaluate(spark, expression, rows, ddl):
    return [value for (value,) in collect_tuples(make_df(spark, rows, ddl), expression)]


def evaluate_on_texts(spark, expression, texts):
    return dict(
        zip(texts, evaluate(spark, expression, [(text,) for text in texts], "x string"))
    )


def test_code_trims_only_trailing_spaces(spark):
    expected = {
        "0201  ": "0201",
        " 0201": " 0201",
        "a\t": "a\t",
        "a\xa0": "a\xa0",
        None: None,
    }
    assert evaluate_on_texts(spark, codes.code("x"), expected) == expected


def test_label_in_ignores_case_and_trailing_spaces_but_not_accents(spark):
    expected = {"ÁREA SUR  ": True, " área sur": False, "area sur": False, None: None}
    assert (
        evaluate_on_texts(spark, codes.label_in("x", ["Área Sur "]), expected)
        == expected
    )


def test_payable_folio_preserves_inner_padding_and_propagates_nulls(spark):
    parts = [("0201", "007 "), ("0201 ", "007"), (None, "007"), ("0201", None)]
    folios = evaluate(
        spark, codes.payable_folio(), parts, "company_id string, ref_no string"
    )
    assert folios == ["0201-007", "0201 -007", None, None]


def test_normalizes_folios_and_company_names(spark):
    folios = {"0201 -0 0700": "201-700", "201-700": "201-700", "00-000": "-"}
    names = {"  ÁRIDOS   del Sur ": "áridos del sur", "   ": ""}

    assert evaluate_on_texts(spark, codes.normalize_folio("x"), folios) == folios
    assert evaluate_on_texts(spark, codes.normalize_company_name("x"), names) == names


def test_only_flag_zero_withholds_vat(spark):
    flags = [("0",), ("0 ",), ("1",), ("00",), (None,)]
    decoded = evaluate(spark, codes.withholds_vat(), flags, "vat_flag string")
    assert decoded == ["SI", "SI", "NO", "NO", "NO"]


def test_period_index_is_null_for_malformed_periods(spark):
    malformed = [
        "2019-12",
        "201913",
        "201900",
        "201912 ",
        "201912\n",
        "٢٠١٩١٢",
        "",
        None,
    ]
    expected = {"201912": 2019 * 12 + 12} | dict.fromkeys(malformed)
    assert evaluate_on_texts(spark, periods.period_index("x"), expected) == expected


def test_month_boundaries_are_independent_of_session_time_zone(spark):
    boundaries = [
        "2019-11-30 23:59:59.999999",
        "2019-12-01",
        "2019-12-31 23:59:59.999999",
        "2020-01-01",
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        df = make_df(spark, [(boundary,) for boundary in boundaries], "t timestamp_ntz")
        actual = collect_tuples(
            df, periods.period_of("t"), periods.in_periods("t", "201912", "201912")
        )

    assert actual == [
        ("201911", False),
        ("201912", True),
        ("201912", True),
        ("202001", False),
    ]


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)), st.integers(0, 40))
def test_period_arithmetic_matches_calendar(day, months):
    period = f"{day:%Y%m}"
    shifted_period = periods.shift_period(period, months)

    assert periods.first_day(period) <= day <= periods.last_day(period)
    assert periods.shift_period(shifted_period, -months) == period
    assert len(set(periods.period_range(period, shifted_period))) == months + 1


def test_totals_preserve_ten_decimal_places(spark):
    rows = [
        ("999999999999999.9999", "999999.999999"),
        ("0.0001", "0.000002"),
        (None, 1),
    ]
    amounts = make_df(spark, rows, "amount decimal(19,4), fx_rate decimal(12,6)")
    total = money.sum_converted(money.converted())
    minimum = F.min(money.converted()).cast(money.CONVERTED_TOTAL_TYPE)

    assert collect_tuples(
        amounts.agg(
            total,
            money.add_totals(total, minimum),
            money.subtract_totals(total, minimum),
        )
    ) == [
        tuple(Decimal(f"999999999998999999900.000000000{digit}") for digit in (3, 5, 1))
    ]


def test_round_to_whole_units_rounds_half_away_from_zero(spark):
    amounts = [("2.5",), ("-2.5",), ("2.4999999999",), (None,)]
    rounded = evaluate(
        spark, money.round_to_whole_units(F.col("x")), amounts, "x decimal(32,10)"
    )
    assert rounded == [3, -3, 2, None]


def test_true_condition_names_skips_false_and_null_conditions(spark):
    findings = true_condition_names(
        {"odd": F.col("x") % 2 == 1, "small": F.col("x") < 5}
    )
    actual = evaluate(spark, findings, [(1,), (7,), (None,)], "x int")
    assert actual == [["odd", "small"], ["odd"], []]
