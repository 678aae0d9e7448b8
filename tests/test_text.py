import csv
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from closebook.sources.text import (
    STATEMENT_FIELDS,
    export_csv,
    load_statement_text,
    read_export,
)
from tests.support import collect_multiset, make_df, settings, collect_tuples

EXPORT_SCHEMA = "name string, company_id string, amount decimal(32,10), seq string"
# Synthetic names that deliberately exercise CSV edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "\\N",
    "null",
    "#x",
    "\t",
    "\ufeffx",
    "🏗",
]
EDGE_CASE_TEXTS += [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    " x ",
    "a\x00b",
    "\x00",
    "\u2028",
    "name",
]


def test_csv_export_round_trip_is_lossless(spark, target):
    rng = random.Random(2)
    combined_texts = [
        "".join(rng.choices(EDGE_CASE_TEXTS[1:], k=4)) for _ in range(300)
    ]
    amounts = ["0.0000000001", "0", None, "-9999999999999999999999.9999999999"]
    rows = [
        (name, "0201", rng.choice(amounts), name)
        for name in EDGE_CASE_TEXTS + combined_texts
    ]
    source_df = make_df(
        spark,
        [*rows, (None, "0202", None, None), ("x", "0202", 1, "007")],
        EXPORT_SCHEMA,
    )

    export_csv(source_df, target, ["company_id"])

    assert read_export(spark, target).dtypes == source_df.dtypes
    assert collect_multiset(read_export(spark, target)) == collect_multiset(source_df)


def test_export_writes_standard_csv_and_replaces_previous_export(spark, target):
    export_csv(
        make_df(spark, [("old", "0202", 1, "1")], EXPORT_SCHEMA), target, ["company_id"]
    )
    latest_df = make_df(
        spark, [('Ø 12", "a\\b",\nc', "0201", "1.5", "01")], EXPORT_SCHEMA
    )

    folder = export_csv(latest_df, target, ["company_id"])

    (path,) = Path(folder).glob("*/*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["name", "amount", "seq"],
            ['Ø 12", "a\\b",\nc', "1.5000000000", "01"],
        ]
    assert path.parent.name == "company_id=0201"
    assert collect_multiset(read_export(spark, target)) == collect_multiset(latest_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_with_original_text(
    spark, tmp_path, target, line_end
):
    valid_records = [
        '1," EP ""1"", a\\b",2019/12/31 23:59:59,1900/01/01,10.5,2.000001',
        "2,,,,,",
    ]
    # Synthetic, deliberately malformed records mapped to their expected quarantine reasons.
    malformed_records = {
        "3,EP-3,2019/02/30 00:00:00,,n/a,1": "bad_date",
        "4,EP-4,2019/02/03 25:00:00,,1,1": "bad_date",
        "5,EP-5,2019/02/03,03/02/2019,1,1": "bad_date",
        "6,EP-6,2019/02/03,,n/a,1": "bad_amount",
        '7,EP-7,2019/02/03,,1,"1,5"': "bad_amount",
        "8,EP-8,2019/02/03": "bad_record",
        "9,EP-9,2019/02/03,,1,1,1": "bad_record",
        "ten,EP-10,2019/02/03,,1,1": "bad_record",
    }
    csv_path = tmp_path / "statements.csv"
    csv_path.write_text(
        line_end.join(
            [",".join(STATEMENT_FIELDS), *valid_records, *malformed_records, ""]
        ),
        newline="",
    )

    result = load_statement_text(spark, str(csv_path), target)

    assert sorted(collect_tuples(result.accepted())) == [
        (
            1,
            ' EP "1", a\\b',
            date(2019, 12, 31),
            date(1900, 1, 1),
            "201912",
            Decimal("21.0000105"),
        ),
        (2, None, None, None, None, None),
    ]
    assert (
        dict(collect_tuples(result.quarantined(), "original_text", "problem"))
        == malformed_records
    )
    assert collect_multiset(
        result.quarantined(), "created_date", "converted_amount"
    ) == {(None, None): len(malformed_records)}


def test_rejects_file_with_mismatched_header(spark, tmp_path, target):
    csv_path = tmp_path / "statements.csv"
    csv_path.write_text(",".join(reversed(STATEMENT_FIELDS)) + "\n1,1,,,EP-1,1\n")

    with pytest.raises(Exception, match="header"):
        load_statement_text(spark, str(csv_path), target)


def test_csv_is_split_across_tasks_when_multiline_is_disabled(spark, tmp_path, target):
    records = [
        f"{statement_id},EP-{statement_id},2019/12/10,,1,1"
        for statement_id in range(500)
    ]
    (tmp_path / "large.csv").write_text(
        "\n".join([",".join(STATEMENT_FIELDS), *records])
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        result = load_statement_text(
            spark, str(tmp_path / "large.csv"), target, multiline=False
        )

    assert sorted(collect_tuples(result.accepted(), "statement_id")) == list(
        zip(range(500))
    )
    assert len(result.accepted().inputFiles()) > 2
