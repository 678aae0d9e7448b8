"""Check that job results exactly match their SQL definitions."""

import random
import re
import threading

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebook.cli import JOBS
from closebook.definitions import load_sql_definition
from closebook.sources.catalog import catalog_unit_projects
from closebook.sources.schemas import SCHEMAS
from tests.books import ExtractsBuilder
from tests.support import assert_matches_sql, get_physical_plan, settings

APPROXIMATE_JOBS = {
    "approx_amount_quantiles",
    "approx_cost_center_statements",
    "cost_center_suggestions",
    "invoice_lag_estimate",
    "late_invoice_risk",
    "payable_cost_attribution",
    "project_cost_forecast",
    "vendor_segments",
}
SAVED_REPORTS = {
    "publish_accrual_detail": "accrual_detail",
    "publish_open_retentions": "open_retentions",
    "retention_report_export": "open_retentions",
}
EXACT_JOBS = {
    name: job for name, job in JOBS.items() if name not in APPROXIMATE_JOBS
} | {"catalog_unit_projects": catalog_unit_projects}
NON_NULL_COLUMNS = {
    "statements": {"statement_id"},
    "statement_lines": {"statement_id", "line_id"},
    "invoices": {"invoice_id"},
    "subcontracts": {"subcontract_id"},
    "contract_origins": {"origin_id"},
    "org_units": {"org_id"},
    "statuses": {"status_id"},
    "retention_movements": {"movement_id"},
}
EMPTY_INPUT_ROW_COUNTS = {
    "accrual_subtotals": 1,
    "backfill_accrual_detail": 26,
    "broken_links": 12,
    "month_end_close": 9,
    "source_key_audit": 9,
}
MATERIALIZING_OR_ITERATIVE_JOBS = (
    "accrual_audit_sample",
    "accrual_late_refresh",
    "ledger_add_measures",
    "ledger_post_retentions",
    "ledger_provision_cost",
    "org_tree_retentions",
    "retention_release_matching",
    "retention_report_export",
    "statement_upsert",
    "statement_validation",
    "vendor_groups",
)


@pytest.fixture(scope="module")
def rough_extracts(test_data, tmp_path_factory):
    """Write the sample extracts with synthetic dirty rows added and return the folder.

    One sixth of the rows are duplicated. Each duplicate is either unchanged, has one value
    set to null, or has one value replaced with that of another row.
    """
    folder = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for table in SCHEMAS:
        source = pq.read_table(test_data / "sf0.01" / f"{table}.parquet")
        rows = source.to_pylist()
        nullable = [
            name
            for name in source.column_names
            if name not in NON_NULL_COLUMNS.get(table, ())
        ]
        for row in rng.sample(rows, len(rows) // 6):
            column = rng.choice(nullable)
            value = rng.choice([row[column], None, rng.choice(rows)[column]])
            rows.append(row | {column: value})
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), folder / f"{table}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty_extracts(tmp_path_factory):
    books = ExtractsBuilder(tmp_path_factory.mktemp("empty"))
    books.rows = {table: [] for table in SCHEMAS}
    return books.write()


def assert_scalable(df):
    """Assert that the physical plan has no Cartesian products, nested loop joins or Python UDFs.

    This requirement applies to a job's result and to any intermediate results it materializes.
    """
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )


@pytest.mark.parametrize(
    "name", ["accrual_detail", "ledger_accruals", "accrual_journal"]
)
def test_monthly_job_matches_sql_with_auto_broadcast_disabled(
    spark, rough_extracts, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = EXACT_JOBS[name](spark, rough_extracts)
        assert_scalable(result)
        assert assert_matches_sql(result, load_sql_definition(name), rough_extracts) > 0
