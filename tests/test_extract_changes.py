import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebook import Extracts, SchemaError, reports
from closebook.cli import main
from closebook.operators.multisets import diff_rows, apply_row_diff
from closebook.plans.extract_changes import (
    UNDATED_TABLES,
    apply_changes,
    compare_extracts,
    find_restated_accruals,
    read_saved_changes,
)
from tests.books import APPROVED, add_worked_example
from tests.support import (
    assert_result,
    collect_multiset,
    make_df,
    count_shuffled_rows,
    collect_tuples,
)

ROW_SCHEMA = "id long, `a.b` string, row string"
CHANGES_SCHEMA = (
    "table_name string, statement_id long, added_rows long, removed_rows long"
)


def generate_random_rows(seed):
    rng = random.Random(seed)
    texts = [None, "", "a", "a "]
    return [
        (rng.choice([None, *range(40)]), *rng.choices(texts, k=2)) for _ in range(500)
    ]


@pytest.mark.parametrize("section", ["id", "0", "hash(id, row)"])
def test_row_diff_matches_multiset_difference_and_round_trips(spark, section):
    common_rows = generate_random_rows(0)
    old_rows = [
        *common_rows,
        *generate_random_rows(1)[:30],
        (50, None, "a"),
        *[(51, "x", "x")] * 9,
    ]
    new_rows = [
        *common_rows,
        *generate_random_rows(2)[:30],
        (50, "a", None),
        *[(None, None, None)] * 10,
    ]
    old_df, new_df = (make_df(spark, rows, ROW_SCHEMA) for rows in (old_rows, new_rows))

    changes = diff_rows(old_df, new_df, F.expr(section))

    expected = Counter(new_rows)
    expected.subtract(old_rows)
    assert collect_multiset(changes) == Counter(
        (*row, n) for row, n in expected.items() if n
    )
    assert collect_multiset(apply_row_diff(old_df, changes, tile_rows=3)) == Counter(
        new_rows
    )


def test_apply_row_diff_rejects_diff_from_different_table(spark):
    df = make_df(spark, [(1, "a", None)], ROW_SCHEMA)
    changes = diff_rows(df.union(df), df.limit(0), F.col("id"))

    with pytest.raises(Exception, match="too few copies to remove"):
        apply_row_diff(df, changes).collect()


def test_row_diff_skips_unchanged_buckets_and_aggregates_duplicates_before_shuffle(
    spark,
):
    skewed_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id")
    old_df, new_df = (
        spark.range(size, numPartitions=4).select(skewed_id)
        for size in (200_000, 200_004)
    )

    changes = diff_rows(old_df, new_df, F.shiftright("id", 8))

    assert collect_multiset(changes) == {
        (0, 1): 1,
        (200_000, 1): 1,
        (200_002, 1): 1,
        (200_003, 1): 1,
    }
    assert count_shuffled_rows(changes) < 4_000


def test_changes_are_counted_per_affected_statement(spark, books, target):
    add_worked_example(books)
    books.add("statement_lines", statement_id=2, line_id=1)
    books.add("ap_documents", company_id="0201", ref_no="3 ", doc_type="C")
    old_dir = books.write()
    books.rows["statement_lines"].pop()
    books.rows["ap_documents"].pop()
    books.rows["line_allocations"][0]["cost_center"] = "05150 "
    books.rows["status_history"] += [{"statement_id": 99}, {"status_id": APPROVED}] * 2
    # Statement 9 shares an invoice with statement 1, and statement 1 appears twice.
    books.add("statements", statement_id=9, invoice_id=1)
    books.add("statements", statement_id=1, invoice_id=10)
    books.add("invoices", invoice_id=10, folio="0201-1  ")
    books.rows["ap_documents"] += [
        {"company_id": "0201", "ref_no": "1", "doc_type": "P"}
    ] * 2
    books.rows["ap_documents"] += [
        {"company_id": "0201 ", "ref_no": "1"},
        {"ref_no": "1"},
    ]
    books.add("ap_documents", company_id="0201", ref_no="5")
    new_dir = books.write()

    changes = compare_extracts(spark, old_dir, new_dir, target)

    assert_result(
        changes,
        CHANGES_SCHEMA,
        [
            ("ap_documents", 1, 2, 0),
            ("ap_documents", 9, 2, 0),
            ("ap_documents", 3, 0, 1),
            ("ap_documents", None, 3, 0),
            ("statement_lines", 2, 0, 1),
            ("line_allocations", 1, 1, 1),
            ("status_history", 99, 2, 0),
            ("status_history", None, 2, 0),
        ],
    )
    assert sorted(
        collect_tuples(read_saved_changes(spark, target)["line_allocations"])
    ) == [
        (1, 1, "05150", 1, -1),
        (1, 1, "05150 ", 1, 1),
    ]
    updated = apply_changes(spark, old_dir, target)
    expected = Extracts.from_folder(spark, new_dir)
    assert all(
        collect_multiset(updated[table]) == collect_multiset(expected[table])
        for table in UNDATED_TABLES
    )


def test_restated_accruals_match_diff_of_two_full_runs(spark, test_data):
    tables = Extracts.from_folder(spark, str(test_data / "sf0.01"))

    def sample_extracts(seed):
        in_sample = F.expr(f"pmod(xxhash64({seed}, *), 12) > 0")
        return tables.replace(
            **{table: tables[table].where(in_sample) for table in UNDATED_TABLES}
        )

    old_tables = sample_extracts(1)
    new_tables = sample_extracts(2)

    restated = find_restated_accruals(spark, old_tables, new_tables)

    before, after = (
        collect_multiset(reports.eligible_allocations(spark, source))
        for source in (old_tables, new_tables)
    )
    added = [(*row, "added") for row in after - before]
    withdrawn = [(*row, "withdrawn") for row in before - after]
    assert (
        added and withdrawn and collect_multiset(restated) == Counter(added + withdrawn)
    )


def test_comparing_identical_or_invalid_extracts_saves_no_changes(
    spark, books, target, tmp_path
):
    folder = add_worked_example(books).write()

    assert (
        main(["compare", "--earlier", folder, "--source", folder, "--target", target])
        == 0
    )
    with pytest.raises(SchemaError):
        compare_extracts(spark, str(tmp_path), folder, target)

    assert all(df.isEmpty() for df in read_saved_changes(spark, target).values())
