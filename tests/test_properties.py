"""Property-based tests for report invariants."""

from datetime import date, datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from closebook import CloseParams, reports
from closebook.definitions import load_sql_definition
from closebook.reports.accruals import select_distinct_amounts
from tests.books import APPROVED, PAID, REJECTED, SHOUTED, WAITING, ExtractsBuilder
from tests.support import assert_matches_sql, collect_multiset

TIMES = st.datetimes(datetime(2019, 11, 28), datetime(2020, 1, 5))
STATEMENTS = st.lists(
    st.fixed_dictionaries(
        {
            "number": st.integers(1, 12),
            "subcontract_id": st.sampled_from([1, 1, 2, None]),
            "status_id": st.sampled_from([APPROVED, PAID, SHOUTED, WAITING, REJECTED]),
            "created_at": st.just(datetime(2019, 12, 31, 23, 59, 59)) | TIMES,
            "issued_at": st.just(datetime(2020, 1, 1)) | TIMES | st.none(),
            "amount": st.sampled_from([100, 100, -3, "0.0001", None]),
            "centers": st.lists(
                st.sampled_from(["05150", "05150 ", "05154", None]), min_size=1
            ),
        }
    ),
    min_size=15,
    max_size=30,
)
fast_settings = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.too_slow],
)


def build_extracts(tmp_path_factory, statements):
    builder = ExtractsBuilder(tmp_path_factory.mktemp("books"))
    builder.subcontract(1)
    builder.subcontract(2, returned_net=12)
    for statement in statements:
        builder.statement(**statement)
    return builder


@fast_settings
@given(statements=STATEMENTS)
def test_duplicate_input_rows_do_not_change_reports(
    spark, tmp_path_factory, statements
):
    builder = build_extracts(tmp_path_factory, statements)
    original_dir = builder.write()
    builder.rows = {table: rows * 2 for table, rows in builder.rows.items()}
    duplicated_dir = builder.write()

    for report in (reports.accrual_detail, reports.open_retentions):
        assert_matches_sql(
            report(spark, duplicated_dir),
            load_sql_definition(report.__name__),
            original_dir,
        )


@fast_settings
@given(statements=STATEMENTS)
def test_distinct_detail_amounts_match_accrual_amounts_for_closing_month(
    spark, tmp_path_factory, statements
):
    input_dir = build_extracts(tmp_path_factory, statements).write()

    amounts_df = reports.accrual_amounts(spark, input_dir).where(
        "created_period = '201912'"
    )

    assert collect_multiset(
        select_distinct_amounts(reports.accrual_detail(spark, input_dir))
    ) == collect_multiset(amounts_df)


@fast_settings
@given(statements=STATEMENTS, cutoff=st.dates(date(2019, 11, 28), date(2020, 1, 5)))
def test_later_cutoff_never_removes_retentions(
    spark, tmp_path_factory, statements, cutoff
):
    input_dir = build_extracts(tmp_path_factory, statements).write()

    earlier_retentions = collect_multiset(
        reports.open_retentions(spark, input_dir, CloseParams(cutoff=cutoff))
    )

    assert earlier_retentions <= collect_multiset(
        reports.open_retentions(spark, input_dir)
    )
