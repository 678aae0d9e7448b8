"""All keys, passwords, users and hosts here are synthetic test data."""

import random
import re
from collections import Counter
from hashlib import sha256
from unittest.mock import patch

import regex
from pyspark.sql import DataFrameWriter

from closebook.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SECRET,
    find_credentials,
    redact_credentials,
)
from closebook.llm.queries import credential_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_multiset, get_physical_plan, collect_tuples

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "Made/Up+0" * 4
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
LINKED_SPAN_CASES = {
    "pwd=hunter2": [],
    "user=ann host=db.example": [],
    f"see {FAKE_SECRET}": [],
    "user=ann pwd=hunter2": [("account", "ann"), ("passphrase", "hunter2")],
    "🏗 DB_HOST: db:5432\nDB_PASS: 'h!nt'": [
        ("host", "db:5432"),
        ("passphrase", "h!nt"),
    ],
    f"{FAKE_ACCESS_KEY} / {FAKE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_SECRET),
    ],
    f"https://api.example/v1 with {FAKE_HEX_TOKEN}": [
        ("url_host", "api.example"),
        ("hex", FAKE_HEX_TOKEN),
    ],
    "db://ann:pw@db.test/x": [
        ("url_user", "ann"),
        ("url_password", "pw"),
        ("url_host", "db.test"),
    ],
    f"https://files.example/{FAKE_SECRET}": [],
    f"https://files.example/get?id={FAKE_SECRET}": [],
    f"client_id={FAKE_SECRET}": [],
    "user=ann\n \npwd=hunter2": [],
    "[one]\r\nuser=ann\r\n[two]\r\npwd=hunter2": [],
    "user=ann, compass=north": [],
    "user=ann"
    + " " * 252
    + "pwd=hunter2": [("account", "ann"), ("passphrase", "hunter2")],
    "user=ann" + " " * 253 + "pwd=hunter2": [],
}


def detect_spans(spark, texts, **options):
    spans_by_doc = dict(
        collect_tuples(find_credentials(documents(spark, enumerate(texts)), **options))
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def strong_spans(text, assign_group=2):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assign_pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span(assign_group)) for m in assignments if len(m[2]) >= 8]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "Token=",
        "API_key: '",
        'secret" = ',
        "toKen=",
        "abc",
        "12345678",
        "AKIA",
    ]
    fragments += [FAKE_ACCESS_KEY, FAKE_HEX_TOKEN, FAKE_HEX_TOKEN[:16], *" \n=:é🏗"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)]

    detected = detect_spans(spark, texts)

    actual = [
        [s for s in spans if s[0] in ("assign", "access", "hex")] for spans in detected
    ]
    assert actual == [strong_spans(text) for text in texts]


def test_report_assignment_spans_start_at_key_name(spark, tmp_path):
    expected_spans = {
        "🏗 API_key\" : 'abcdefgh'": "assign:2:22",
        f"token={FAKE_HEX_TOKEN}": "assign:0:38,hex:6:38",
        f"secret={FAKE_ACCESS_KEY}": "assign:0:27,access:7:27",
        f"{FAKE_HEX_TOKEN}apikey=abcdefgh passwd:12345678": "hex:0:33,assign:32:47,assign:48:63",
        "token=abcdefg token=abcdefgh": "assign:14:28",
        None: "",
    }
    documents(spark, enumerate(expected_spans)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    report = credential_report(spark, str(tmp_path))

    assert sorted(collect_tuples(report, "doc_id", "spans", "base_sha256")) == [
        (doc_id, spans, sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected_spans.values())
    ]


def test_whole_matches_option_does_not_affect_linking(spark):
    texts = ["user=ann" + " " * gap + "token=abcdefgh" for gap in (250, 251)]

    assert detect_spans(spark, texts, whole_matches=True) == [
        [("account", 5, 8), ("assign", 258, 272)],
        [("assign", 259, 273)],
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    detected = zip(LINKED_SPAN_CASES, detect_spans(spark, list(LINKED_SPAN_CASES)))

    assert {
        text: [(kind, text[a:b]) for kind, a, b in spans] for text, spans in detected
    } == LINKED_SPAN_CASES


def brute_force_linked_spans(text, max_gap):
    """Return strong spans and linked weak spans by comparing all pairs of matches."""
    scope_breaks = [
        m.start()
        for m in re.finditer(r"\n(?=[ \t\r]*(\[[\w .-]+\]|---)?[ \t\r]*\n)", text)
    ]
    candidates = [
        (*match.span(1), rank, rule)
        for rank, rule in enumerate(CREDENTIAL_PATTERNS)
        for match in regex.finditer(rule.pattern, text, regex.ASCII)
        if len(match[1]) >= rule.min_length
    ]

    def are_linked(left, right):
        (_, first_end, _, first_rule), (second_start, second_end, _, second_rule) = (
            sorted([left, right])
        )
        in_same_scope = not any(
            first_end <= offset < second_end for offset in scope_breaks
        )
        is_near = in_same_scope and 0 <= second_start - first_end <= max_gap
        return is_near and (first_rule.role == SECRET) != (second_rule.role == SECRET)

    reported = [
        span
        for span in candidates
        if not span[3].is_weak or any(are_linked(span, other) for other in candidates)
    ]
    return [
        (rule.kind, start, end)
        for start, end, _, rule in sorted(reported, key=lambda s: s[:3:2])
    ]


def test_linked_spans_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "user=ann",
        "pwd=hunter2",
        "host: db.test",
        "db://ann:pw@db.test",
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
    ]
    fragments += [
        FAKE_HEX_TOKEN,
        "\n\n",
        "\n[next]\n",
        "\n",
        "é🏗",
        "-" * 12,
        "-" * 19,
        "-" * 45,
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(500)]

    assert detect_spans(spark, texts, reach=20) == [
        brute_force_linked_spans(text, 20) for text in texts
    ]


def test_redacts_multi_megabyte_text_at_correct_offsets(spark):
    filler = ["🏗é " * size for size in (170, 171, 512, 1_500_000, 1)]
    docs = documents(spark, [(1, f"{FAKE_HEX_TOKEN} ".join(filler))])

    assert collect_tuples(redact_credentials(docs, "?"), "text") == [
        ("? ".join(filler),)
    ]


def test_redacts_every_match_in_credential_dense_text(spark):
    docs = documents(spark, [(1, "é user=ann pwd=hunter2\n" * 20_000)])
    assert collect_tuples(redact_credentials(docs, "?"), "text") == [
        ("é user=? pwd=?\n" * 20_000,)
    ]


def test_redaction_merges_overlapping_spans_and_updates_length_column(spark):
    texts = [
        f"🏗 token={FAKE_HEX_TOKEN}xyz.",
        f"{FAKE_HEX_TOKEN} and {FAKE_ACCESS_KEY}{FAKE_HEX_TOKEN}",
        "clean",
        None,
    ]
    docs = documents(spark, enumerate(texts)).selectExpr("*", "99L AS n")

    redacted = redact_credentials(docs, "?", length_column="n")

    assert redacted.dtypes == docs.dtypes
    expected = [(0, "🏗 token=?", 9), (1, "? and ?", 7), (2, "clean", 99), (3, None, 99)]
    assert sorted(collect_tuples(redacted)) == expected


def test_scans_edge_case_rows_using_only_builtin_functions(spark):
    credential_rows = [
        (7, f"a {FAKE_HEX_TOKEN}"),
        (7, f"a {FAKE_HEX_TOKEN}"),
        (None, f"{generate_text(5, 100_000)} {FAKE_HEX_TOKEN}"),
    ]
    docs = make_edge_case_documents(spark, EDGE_CASE_ROWS + credential_rows)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        detected = find_credentials(docs)
        redacted = redact_credentials(docs, "?")

    assert collect_multiset(detected.where("size(spans) = 1"), "doc_id") == {
        (7,): 2,
        (None,): 1,
    }
    assert detected.count() == docs.count() and redacted.columns == docs.columns
    redacted_rows = [
        (doc_id, text.replace(FAKE_HEX_TOKEN, "?")) for doc_id, text in credential_rows
    ]
    assert collect_multiset(redacted, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS + redacted_rows
    )
    assert not re.search(
        "Python|Arrow|NestedLoop", "".join([*plans, get_physical_plan(redacted)])
    )
    assert find_credentials(documents(spark, [])).isEmpty()
