import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, permutations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.common_extensions import COVER, MODULUS, CommonExtensions
from closebook.llm.periodic_runs import (
    describe_runs,
    find_periodic_runs,
    summarise_runs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_words,
)
from tests.support import (
    assert_result,
    collect_multiset,
    get_physical_plan,
    collect_tuples,
)


def brute_force_runs(text, min_words=12):
    """Return the periodic runs and collapsed text by comparing words at every possible period."""
    words = [word.decode() for word in (text or "").encode().split()]
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_words, 2 * period):
                span = words[start : start + size + period]
                if all(span[shift:] != span[:-shift] for shift in range(1, period)):
                    runs.append((start, len(span), period))
            start += size
    dropped_indices = {
        i for start, size, period in runs for i in range(start + period, start + size)
    }
    retained_words = [word for i, word in enumerate(words) if i not in dropped_indices]
    return sorted(runs, key=lambda run: run[::2]), " ".join(retained_words)


def detect_and_collapse_runs(texts, min_words=12):
    _, runs, _, collapsed = describe_runs(pa.array(texts, pa.string()), min_words)
    runs = [[tuple(run.values()) for run in doc_runs] for doc_runs in runs.to_pylist()]
    return list(zip(runs, collapsed.to_pylist()))


def fibonacci_word(size):
    previous, current = "a", "ab"
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


@pytest.mark.parametrize("size", [2, 30, 31, 32, 62, 200])
def test_extension_lengths_match_longest_common_prefixes(size):
    random_text = "".join(random.Random(size).choices("aaaaaaaaab", k=size))
    left, right = np.array(list(permutations(range(size + 1), 2))).T
    for text in ("a" * size, fibonacci_word(size), random_text):
        index = CommonExtensions(np.frombuffer(text.encode(), np.uint8))

        expected = [
            len(commonprefix([text[a:], text[b:]])) for a, b in zip(left, right)
        ]
        assert index.lengths(left, right).tolist() == expected
        assert len(index.samples) <= size / 5 + len(COVER)


@settings(max_examples=200, derandomize=True, deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.text("abc", max_size=9), st.integers(1, 7))), min_size=1
    ),
    st.sampled_from([2, 5, 12]),
)
def test_runs_match_brute_force(repeat_specs, min_words):
    texts = [
        " ".join("".join(pattern * repeats for pattern, repeats in spec))
        for spec in repeat_specs
    ]
    assert detect_and_collapse_runs(texts, min_words) == [
        brute_force_runs(text, min_words) for text in texts
    ]


def test_detects_nested_runs_without_crossing_document_boundaries():
    texts = [
        " ".join(fibonacci_word(700)),
        "a " * 11,
        "a " * 12,
        "a " * 11,
        "",
        "a b\n" * 6,
    ]
    assert detect_and_collapse_runs(texts) == [brute_force_runs(text) for text in texts]


def test_handles_very_long_periods_and_runs():
    pattern = [f"w{i}" for i in range(60_000)]
    texts = [" ".join(["x", *pattern, *pattern, *pattern[:7], "y"]), "la " * 200_000]

    assert detect_and_collapse_runs(texts) == [
        ([(1, 120_007, 60_000)], " ".join(["x", *pattern, "y"])),
        ([(0, 200_000, 1)], "la"),
    ]


def test_find_periodic_runs_handles_edge_case_rows(spark):
    periodic_text = " ".join(generate_words(1, 20) + generate_words(2, 7) * 4)
    short_rows = [row for row in EDGE_CASE_ROWS if row[0] != 6] + [
        (None, periodic_text),
        *[(8, periodic_text)] * 2,
    ]

    runs_df = find_periodic_runs(
        make_edge_case_documents(spark, [*short_rows, (6, "ha " * 250_000)])
    )

    rows = collect_tuples(runs_df, "doc_id", "runs", "collapsed")
    actual = Counter(
        (doc_id, *(tuple(run.values()) for run in runs), text)
        for doc_id, runs, text in rows
    )
    expected = [
        (doc_id, *runs, collapsed)
        for doc_id, text in short_rows
        for runs, collapsed in [brute_force_runs(text)]
    ]
    assert actual == Counter([*expected, (6, (0, 250_000, 1), "ha")])
    assert collect_multiset(runs_df.where("doc_id = 6"), "n_words", "n_dropped") == {
        (250_000, 249_999): 1
    }


def test_summary_reports_earliest_longest_run(spark):
    text = "x " + "a b c " * 4 + "a y " + "z " * 13 + "q r " * 6
    summary = summarise_runs(
        find_periodic_runs(documents(spark, [(1, text), (2, None)]))
    )

    def digest(content):
        return sha256(content.encode()).hexdigest()

    runs_hash = digest("1,13,3\n15,13,1\n28,12,2\n")
    collapsed_hash = digest("x a b c y z q r")
    assert_result(
        summary,
        "doc_id long, n_runs long, start long, length long, period long, exponent_milli long,"
        "runs_sha256 string, collapsed_sha256 string, n_words long, n_dropped long",
        [
            (1, 3, 1, 13, 3, 4333, runs_hash, collapsed_hash, 40, 32),
            (2, 0, None, None, None, None, digest(""), digest(""), 0, 0),
        ],
    )
    assert get_physical_plan(summary).count("ArrowEvalPython") == 1
    assert summarise_runs(find_periodic_runs(documents(spark, []))).isEmpty()
