import re
from collections import Counter
from hashlib import sha256
from unittest.mock import Mock

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.fill_in_middle import (
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    frame_documents,
    restore_text,
)
from closebook.llm.frames import FrameSplitter, frame_texts, streamed_sha256
from closebook.llm.queries import infilled_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_result,
    collect_multiset,
    get_physical_plan,
    collect_tuples,
)

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    "a <P> b",
    "x<M>",
    "< S> <<S <M P> >",
    " lead",
    "trail \n",
    "é🏗 日本語 語  ß" * 9,
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 8, 100),
    *((seed, generate_text(seed, seed % 40)) for seed in range(200, 300)),
]


def reference_transform(
    doc_id, text, seed=42, percent=50, sentinels=("<P>", "<S>", "<M>")
):
    """Return the expected (n_units, form, prefix_chars, middle_chars, text) for a document."""
    units = UNIT_PATTERN.findall(text)
    hex_digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    split_hash_a, split_hash_b, sample_hash, form_hash = (
        int(hex_digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or any(s in text for s in sentinels)
        or sample_hash % 100 >= percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(
        split_hash % (len(units) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    parts = [sentinels[0] + prefix, sentinels[1] + suffix]
    form, parts = ("spm", parts[::-1]) if form_hash % 100 < 80 else ("psm", parts)
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(parts) + sentinels[2] + middle,
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


def compress_to_rows(texts, frame_bytes):
    columns = frame_texts(pa.array(texts, pa.string()), frame_bytes)
    return list(zip(*(column.to_pylist() for column in columns)))


def decompress_frames(frames):
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(frames), read_across_frames=True
    )
    return stream.read().decode()


@settings(max_examples=300, derandomize=True, deadline=None)
@given(
    st.lists(st.text("ab \n\té日🏗", max_size=30), min_size=1),
    st.integers(4, 12),
    st.data(),
)
def test_splitting_frames_matches_slicing_unit_list(texts, frame_bytes, data):
    for text, (frames, unit_ends, char_ends) in zip(
        texts, compress_to_rows(texts, frame_bytes)
    ):
        units = UNIT_PATTERN.findall(text)
        start, end = sorted(data.draw(st.integers(0, len(units))) for _ in range(2))

        parts = FrameSplitter().split(frames, unit_ends, char_ends, [start, end])

        expected = [
            "".join(segment)
            for segment in (units[:start], units[start:end], units[end:])
        ]
        assert [decompress_frames(part.frames) for part in parts] == expected
        assert [part.chars for part in parts] == list(map(len, expected))
        assert unit_ends[-1:] == [len(units)] * bool(text)


def test_decompresses_only_frames_containing_a_split_point():
    [(frames, unit_ends, char_ends)] = compress_to_rows([generate_text(1, 5_000)], 256)
    splitter = FrameSplitter()
    splitter.decompress = Mock(wraps=splitter.decompress)

    parts = splitter.split(frames, unit_ends, char_ends, [1_000, 4_000])

    assert len(frames) > 80 and splitter.decompress.call_count == 2
    assert len(set(frames) - {frame for part in parts for frame in part.frames}) <= 2


@pytest.mark.parametrize("frame_bytes", [16, 2**14])
def test_edge_case_rows_match_reference_and_round_trip(spark, frame_bytes):
    rows = [*EDGE_CASE_ROWS, *ROWS]

    result = fill_in_middle(
        frame_documents(make_edge_case_documents(spark, rows), frame_bytes=frame_bytes)
    )

    expected = [
        (doc_id, *reference_transform(doc_id, text or ""), text or "")
        for doc_id, text in rows
    ]
    columns = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text"]
    actual = collect_multiset(
        result, *columns, restore_text(), streamed_sha256("frames")
    )
    assert actual == Counter((*row, digest(row[5])) for row in expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected)


def test_handles_custom_config_and_very_long_text(spark):
    sentinel_tokens = ("<|prefix|>", "<|suffix|>", "<|mitte ü|>")
    rows = [*ROWS, (6, generate_text(6, 250_000))]
    sentinels = Sentinels(*sentinel_tokens)

    framed = frame_documents(documents(spark, rows), sentinels)
    result = fill_in_middle(
        framed, InfillingConfig(seed=7, percent=100, sentinels=sentinels)
    )

    expected = [
        (reference_transform(doc_id, text, 7, 100, sentinel_tokens)[-1], text)
        for doc_id, text in rows
    ]
    assert collect_tuples(result, "text", restore_text(sentinels=sentinels)) == expected
    assert "Exchange" not in get_physical_plan(result)


def test_report_hashes_output_and_restored_text(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *reference_transform(doc_id, text), text) for doc_id, text in ROWS
    ]

    assert_result(
        infilled_documents(spark, str(tmp_path)),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long,"
        "output_sha256 string, restored_sha256 string",
        [(*row[:5], digest(row[5]), digest(row[6])) for row in expected],
    )


def test_handles_empty_input_and_null_text(spark):
    assert fill_in_middle(frame_documents(documents(spark, []))).isEmpty()
    result = fill_in_middle(frame_documents(documents(spark, [(1, None)])))
    assert collect_tuples(result) == [(1, 0, "plain", None, None, [], "")]


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("ab", "bc", "d"), ("", "b", "c")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)
