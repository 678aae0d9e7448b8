"""Query plan and data distribution checks that ensure jobs scale to large, skewed tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebook import Extracts, analysis, reports
from closebook.operators import graphs, joins, ordering, pruning, subtrees
from closebook.params import DEFAULTS
from closebook.reports.accruals import prune_to_window
from closebook.sources.layout import cluster_extracts
from closebook.sources.scratch import materialize
from tests.support import collect_multiset, get_physical_plan, settings, collect_tuples

ROW_COUNT = 90_000
# Simulate large tables on small data: disable auto broadcast joins and lower the skew thresholds.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a unique `id` in which a third of the rows share one `key`."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    return spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    arrow_table = df.select("*", F.spark_partition_id().alias("task")).toArrow()
    return max(
        count["counts"].as_py() for count in arrow_table["task"].value_counts()
    ) / len(arrow_table)


def find_table_scan(table, plan):
    return next(line for line in plan.splitlines() if f"/{table}.parquet" in line)


def test_lookup_and_semi_joins_split_hot_key_unlike_plain_join(as_if_large, skewed):
    keys_df = skewed.select("key")

    assert max_partition_fraction(skewed.join(keys_df.distinct(), "key")) > 1 / 3
    assert max_partition_fraction(joins.lookup_join(skewed, keys_df, "key", [])) < 0.1
    assert (
        max_partition_fraction(joins.semi_join(skewed, keys_df, "key").distinct()) < 0.1
    )


def test_fan_out_join_splits_key_skewed_on_both_sides(as_if_large, spark):
    single_key_df = spark.range(300).withColumn("key", F.col("id") % 1)

    joined_df = joins.fan_out_join(
        single_key_df, single_key_df.toDF("other", "key"), "key", tile_rows=20
    )

    assert max_partition_fraction(joined_df) < 0.1


def test_window_operators_split_skewed_partition(as_if_large, skewed):
    assert (
        max_partition_fraction(
            ordering.with_previous(skewed, ["key"], ["id"], "previous")
        )
        < 0.1
    )
    assert (
        max_partition_fraction(ordering.with_running_total(skewed, [], ["id"], "key"))
        < 0.15
    )


@pytest.mark.parametrize("last_parent", ["NULL", "0"], ids=["chain", "loop"])
def test_deep_hierarchy_rollup_materializes_at_most_one_row_per_node(
    spark, monkeypatch, last_parent
):
    node_count, materialized_counts = 20_000, []

    def materialize_spy(df, purpose):
        materialized_df = materialize(df, purpose)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    for module in (subtrees, graphs):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    nodes_df = spark.range(node_count).selectExpr("id AS node", "1L AS n")
    edges_df = nodes_df.selectExpr(
        "node", f"if(node + 1 < {node_count}, node + 1, {last_parent})"
    )

    totals = dict(collect_tuples(subtrees.compute_subtree_totals(nodes_df, edges_df)))

    assert totals == {
        node: node + 1 if last_parent == "NULL" else node_count
        for node in range(node_count)
    }
    assert max(materialized_counts) == node_count and len(materialized_counts) < 25


def test_pruning_excludes_other_months_despite_outlier_id(spark, books):
    books.subcontract(1)
    for offset in range(300):
        in_december = offset == 0 or offset >= 280
        books.statement(
            10**12 + offset, created_at="2019-12-10" if in_december else "2019-06-10"
        )
    tables = Extracts.from_folder(spark, books.write())

    assert (
        prune_to_window(tables, DEFAULTS.closing_month_only()).line_allocations.count()
        == 21
    )


def test_prunes_statement_child_tables_to_closing_month(spark, test_data):
    tables = Extracts.from_folder(spark, str(test_data / "sf0.1"))

    pruned = prune_to_window(tables, DEFAULTS.closing_month_only())

    for table in ("line_allocations", "statement_lines", "status_history"):
        expected = collect_multiset(
            tables[table].join(pruned.statements, "statement_id", "left_semi")
        )
        actual = collect_multiset(pruned[table])
        assert expected <= actual and actual.total() < 1.01 * expected.total()


def test_prunes_invoices_and_payables_to_closing_month(as_if_large, spark, test_data):
    tables = Extracts.from_folder(spark, str(test_data / "sf0.1"))

    pruned = prune_to_window(tables, DEFAULTS.closing_month_only())

    invoices_df = tables.invoices.join(pruned.statements, "invoice_id", "left_semi")
    join_condition = F.expr("rtrim(company_id || '-' || ref_no) = rtrim(folio)")
    payables_df = tables.ap_documents.join(invoices_df, join_condition, "left_semi")
    for table, expected_df in (
        ("invoices", invoices_df),
        ("ap_documents", payables_df),
    ):
        expected = collect_multiset(expected_df)
        actual = collect_multiset(pruned[table])
        assert expected <= actual and actual.total() < 1.01 * expected.total()


@pytest.mark.parametrize(
    "report", [reports.accruals_with_ap_period, reports.accrual_detail_as_of_close]
)
def test_pruning_large_tables_preserves_report_results(spark, test_data, report):
    source = str(test_data / "sf0.01")
    unpruned_df = report(spark, source)
    with settings(spark, LARGE_SCALE_SETTINGS):
        pruned_df = report(spark, source)

    assert "Subquery" in get_physical_plan(
        pruned_df
    ) and "Subquery" not in get_physical_plan(unpruned_df)
    expected = collect_multiset(unpruned_df)
    assert expected and collect_multiset(pruned_df) == expected


def test_pruning_works_without_static_payables_table(as_if_large, spark, books):
    books.statement(1, created_at="2019-12-10")
    tables = Extracts.from_folder(spark, books.write())
    frames = {table: tables[table] for table in books.rows if table != "ap_documents"}

    pruned = prune_to_window(
        Extracts.from_frames(frames), DEFAULTS.closing_month_only()
    )

    assert pruned.invoices.count() == 1


def test_tables_are_pruned_if_any_is_large_or_of_unknown_size(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**10)
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), small_df.schema
    )

    assert not pruning.should_prune(small_df, small_df)
    assert pruning.should_prune(small_df, large_df) and pruning.should_prune(
        unknown_size_df
    )


def test_building_accrual_reports_triggers_no_spark_job(as_if_large, spark, test_data):
    tables = Extracts.from_folder(spark, str(test_data / "sf0.001"))
    tables.check()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "building")

    for report in (
        reports.ledger_accruals,
        reports.eligible_allocations,
        reports.accrual_amounts,
    ):
        report(spark, tables)
    spark.range(1).collect()

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(tracker.getJobIdsForGroup("building")) == 1


@pytest.mark.parametrize(
    "address_bits, most_strays", [(21, 1), (11, 900), (2, ROW_COUNT)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, address_bits, most_strays
):
    df = spark.range(ROW_COUNT)
    bloom_filter = pruning.BloomFilter(df.where("id % 10 = 0"), "id", address_bits)

    matched_keys = {key for (key,) in collect_tuples(bloom_filter.sift(df))}

    assert (
        matched_keys >= set(range(0, ROW_COUNT, 10))
        and len(matched_keys) <= ROW_COUNT // 10 + most_strays
    )


def test_accrual_join_uses_skew_join_for_hot_subcontract(as_if_large, spark, test_data):
    tables = Extracts.from_folder(spark, str(test_data / "sf0.1"))
    [(hot_key,)] = collect_tuples(tables.statements, F.mode("subcontract_id"))
    skewed_key = F.when(F.col("statement_id") % 3 == 0, hot_key).otherwise(
        F.col("subcontract_id")
    )
    accruals_df = reports.eligible_allocations(
        spark,
        tables.replace(
            statements=tables.statements.withColumn("subcontract_id", skewed_key)
        ),
    )

    accruals_df.toArrow()

    assert re.search(
        r"Join\(skew=true\) \[hash\(subcontract_id", get_physical_plan(accruals_df)
    )


def test_monthly_close_pushes_down_filters_and_prunes_columns(
    as_if_large, spark, test_data
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            reports.ledger_accruals(spark, str(test_data / "sf0.01"))
        )

    assert "GreaterThanOrEqual(created_at,2019-12-01T00:00)" in find_table_scan(
        "statements", plan
    )
    assert "EqualTo(posting_period,201912)" in find_table_scan("ledger", plan)
    assert "GreaterThanOrEqual(invoice_id," in find_table_scan("invoices", plan)
    for table in ("line_allocations", "statement_lines", "status_history"):
        assert "GreaterThanOrEqual(statement_id," in find_table_scan(table, plan)
    for unused_column in (
        "description",
        "allocated_amount",
        "contract_name",
        "vendor_name",
        "changed_at",
    ):
        assert unused_column not in plan


def test_clustering_preserves_rows_and_writes_disjoint_id_ranges(spark, books, target):
    for i in range(60):
        books.statement(i * 37 % 60)
    source = Extracts.from_folder(spark, books.write())

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "20"}):
        clustered = cluster_extracts(spark, source, target)

    files = Path(target, "line_allocations.parquet").glob("*.parquet")
    ids_per_file = sorted(
        pq.read_table(file)["statement_id"].to_pylist() for file in files
    )
    assert ids_per_file == [list(range(start, start + 20)) for start in (0, 20, 40)]
    assert all(
        collect_multiset(clustered[table]) == collect_multiset(source[table])
        for table in books.rows
    )


def test_reports_force_broadcast_only_for_bloom_filters(as_if_large, spark, test_data):
    for report in (
        reports.accrual_detail,
        reports.ledger_accruals,
        reports.open_retentions,
    ):
        plan = get_physical_plan(report(spark, str(test_data / "sf0.001")))
        broadcast_joins = [
            line for line in plan.splitlines() if "BroadcastHashJoin" in line
        ]
        assert all("], [_bloom_address#" in line for line in broadcast_joins)
        # One for each of the five related tables, plus one for the invoices feeding the folio filter.
        assert plan.count("BroadcastExchange") == len(broadcast_joins) <= 6


def test_vendor_ranking_applies_window_group_limit_before_shuffle(spark, test_data):
    ranking_df = analysis.top_accrued_vendors(spark, str(test_data / "sf0.001"))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", get_physical_plan(ranking_df))
