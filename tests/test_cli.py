from pathlib import Path

import pyarrow.parquet as pq

from closebook import CloseParams, VersionedTable
from closebook.cli import JOBS, STREAMS, main
from closebook.plans.close import open_close_bundle
from closebook.sources.text import STATEMENT_FIELDS
from tests.books import add_worked_example
from tests.support import collect_tuples


def test_list_prints_all_jobs_and_streams(capsys):
    assert main(["list"]) == 0

    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.startswith(" ")] == [
        *JOBS,
        *STREAMS,
    ]


def test_close_saves_reports_and_prints_control_totals(spark, books, target, capsys):
    path_args = ["--source", add_worked_example(books).write(), "--target", target]
    companies = [f"02{number:02}" for number in range(1, 13)]

    assert (
        main(["close", *path_args, "--cutoff", "2020-01-31", "--companies", *companies])
        == 0
    )

    stdout = capsys.readouterr().out
    assert "650.0000000000" in stdout and all(
        stdout.count(code) == 3 for code in companies
    )
    bundle = open_close_bundle(spark, target, CloseParams(companies=companies))
    assert bundle.read("ledger_retentions").count() == 3


def test_run_forwards_params_and_saves_result(spark, books, target):
    path_args = ["--source", add_worked_example(books).write(), "--target", target]

    assert main(["run", "open_retentions", *path_args, "--cutoff", "2019-12-31"]) == 0

    assert collect_tuples(VersionedTable(spark, target).read(), "period") == [
        ("201912",)
    ]


def test_follow_processes_all_available_input(spark, books, tmp_path, target):
    statements = pq.read_table(
        f"{add_worked_example(books).write()}/statements.parquet"
    )
    feeds_dir = str(tmp_path / "feeds")
    pq.write_to_dataset(statements, f"{feeds_dir}/statements")

    command = ["follow", "monthly_billing", "--feeds", feeds_dir, "--target", target]
    assert main(command) == main([*command, "--compact", "--rows", "1"]) == 0

    assert VersionedTable(spark, f"{target}/monthly_billing").read().count() == 4


def test_reloading_text_leaves_first_version_unused(spark, tmp_path, target, capsys):
    csv_path = tmp_path / "statements.csv"
    csv_path.write_text(",".join(STATEMENT_FIELDS) + "\n1,EP-1,2019/12/10,,100,1\n")
    for _ in range(2):
        assert main(["load-text", "--text", str(csv_path), "--target", target]) == 0
    assert "Accepted 1 records" in capsys.readouterr().out

    assert main(["unused-folders", "--target", target]) == 0

    (unused_dir,) = capsys.readouterr().out.splitlines()
    assert "/data/v000001-" in unused_dir


def test_invalid_input_exits_with_error_before_writing(spark, tmp_path, target, capsys):
    path_args = ["--source", str(tmp_path), "--target", target]

    assert main(["close", *path_args, "--period", "2019-12"]) == 1
    assert "yyyyMM" in capsys.readouterr().err
    assert main(["close", *path_args]) == 1
    assert "statements cannot be read" in capsys.readouterr().err
    assert main(["run", "open_retentions", *path_args]) == 1
    assert "cannot be read" in capsys.readouterr().err
    assert not Path(target).exists()
