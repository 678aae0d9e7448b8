from pathlib import Path

import pytest
from pyspark.sql import functions as F

from closebook import VersionedTable
from closebook.sources.bundles import OutputBundle
from closebook.sources.changes import ChangeTable
from closebook.sources.versions import ConcurrentWriteError, VersionLog
from tests.support import collect_multiset, make_df, collect_tuples


def make_periods_df(spark, *rows):
    return make_df(spark, rows, "period string, n int")


def test_partition_values_round_trip_unchanged(spark, tmp_path):
    root = str(tmp_path / "data" / "a table=1")
    partition_values = [
        "201912",
        "0012",
        "2019-12",
        "201912 ",
        "",
        None,
        "a/b",
        "other-values",
    ]
    df = make_periods_df(spark, *[(value, 1) for value in partition_values * 2])

    VersionedTable(spark, root, partition_by="period").overwrite(df)

    assert collect_multiset(VersionedTable(spark, root).read()) == collect_multiset(df)
    assert collect_multiset(VersionedTable(spark, root).read(["201912"])) == {
        ("201912", 1): 2
    }


def test_replace_partitions_clears_targets_without_rows_and_preserves_others(
    spark, target
):
    table = VersionedTable(spark, target, partition_by="period")
    table.overwrite(
        make_periods_df(spark, ("201910", 1), ("201911", 1), ("201912", 1)), {"a": 1}
    )
    original_folders = table.folders()
    preserved_folders = table.folders(["201910"])

    table.replace_partitions(
        make_periods_df(spark, ("201912", 2)), ["201911", "201912"], {"b": 2}
    )

    reopened = VersionedTable(spark, target)
    assert sorted(collect_tuples(reopened.read())) == [("201910", 1), ("201912", 2)]
    assert (reopened.folders(["201910"]), reopened.notes) == (
        preserved_folders,
        {"a": 1, "b": 2},
    )
    assert VersionLog(spark, target).unused_folders() == []

    table.replace_partitions(make_periods_df(spark), ["201910"])
    first_version_folder, empty_version_folder = VersionLog(
        spark, target
    ).unused_folders()
    assert (
        first_version_folder == str(Path(preserved_folders[0]).parent)
        and "/v000003-" in empty_version_folder
    )
    assert all(Path(path).exists() for path in original_folders)


def test_rejected_and_failed_writes_leave_table_unchanged(spark, target):
    table = VersionedTable(spark, target, partition_by="period")
    table.overwrite(make_periods_df(spark, ("201912", 1)))

    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(make_periods_df(spark, ("202001", 2)), ["201912"])
    with pytest.raises(ValueError, match="holds struct"):
        table.append(spark.range(1))
    with pytest.raises(Exception, match="out of luck"):
        table.overwrite(
            table.read().withColumn("n", F.raise_error("out of luck").cast("int"))
        )

    assert collect_tuples(VersionedTable(spark, target).read()) == [("201912", 1)]


def test_second_concurrent_writer_fails(spark, target):
    first_writer = VersionedTable(spark, target)
    second_writer = VersionedTable(spark, target)
    first_writer.append(make_periods_df(spark, ("201912", 1)))

    with pytest.raises(ConcurrentWriteError):
        second_writer.append(make_periods_df(spark, ("201912", 2)))

    assert collect_tuples(VersionedTable(spark, target).read()) == [("201912", 1)]


def test_insert_missing_uses_null_safe_equality(spark, target):
    table = VersionedTable(spark, target)
    table.insert_missing(make_periods_df(spark, ("201912", None), (None, 1)))
    table.insert_missing(
        make_periods_df(spark, ("201912", None), (None, 1), ("201912", 0))
    )

    assert collect_multiset(table.read()) == {
        ("201912", None): 1,
        (None, 1): 1,
        ("201912", 0): 1,
    }


def open_counts_table(spark, target):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return ChangeTable(
        spark, target, make_unit_counts(spark.range(0)).schema, "id", sum_by_id
    )


def make_unit_counts(ids_df):
    return ids_df.selectExpr("nullif(id, 0) AS id", "1L AS n")


def test_merging_sparse_keys_writes_only_batch_rows(spark, target):
    open_counts_table(spark, target).merge(make_unit_counts(spark.range(20_000)))
    original_folders = VersionedTable(spark, target).folders()

    open_counts_table(spark, target).merge(
        make_unit_counts(spark.range(0, 20_000, 200))
    )

    *existing_folders, new_folder = VersionedTable(spark, target).folders()
    assert (
        existing_folders == original_folders
        and spark.read.parquet(new_folder).count() == 100
    )
    assert collect_multiset(open_counts_table(spark, target).read(), "n") == {
        (1,): 19_900,
        (2,): 100,
    }


def test_null_keys_can_be_looked_up_and_compaction_preserves_rows_and_metadata(
    spark, target
):
    for batch_size in range(1, 7):
        open_counts_table(spark, target).merge(
            make_unit_counts(spark.range(batch_size)), {"last": batch_size}
        )
    table = open_counts_table(spark, target)
    assert collect_multiset(
        table.read_keys_of(make_unit_counts(spark.range(0, 6, 4)))
    ) == {(None, 6): 1, (4, 2): 1}
    expected = collect_multiset(table.read())

    table.compact()

    compacted = VersionedTable(spark, target)
    assert (
        collect_multiset(compacted.read()),
        len(compacted.folders()),
        compacted.notes,
    ) == (expected, 1, {"last": 6})


def test_reading_nonexistent_table_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, target).read()


def test_bundle_writes_are_visible_only_after_publish(spark, target):
    bundle = OutputBundle(spark, target)
    bundle.write("numbers", spark.range(1))
    bundle.publish()
    assert VersionLog(spark, target).unused_folders() == []

    bundle.write("numbers", spark.range(2))
    assert OutputBundle(spark, target).read("numbers").count() == 1

    bundle.publish()
    assert OutputBundle(spark, target).read("numbers").count() == 2
