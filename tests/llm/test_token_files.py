from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.elias_fano import EliasFano
from closebook.llm.queries import BYTE_VOCABULARY
from closebook.llm.token_files import TokenShard, read_token_files, write_token_files
from closebook.llm.vocabularies import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    unpack_token_ids,
)
from tests.support import collect_tuples


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)),
    st.sampled_from([1, 70]),
    st.data(),
)
def test_elias_fano_select_matches_slice_after_round_trip(values, repeats, data):
    values = sorted(values * repeats)
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))

    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())

    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    offsets = np.random.default_rng(0).integers(1, 2000, 50_000).cumsum()
    encoded = EliasFano.encode(offsets)

    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < np.log2(offsets[-1] / len(offsets)) + 2.2
    )
    assert all(
        encoded.select(i, i + 1) == offsets[i] for i in (0, 255, 256, 257, 49_999)
    )
    with pytest.raises(IndexError):
        encoded.select(0, 50_001)
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    target = str(tmp_path / "token files 100%")
    rows = [
        *EDGE_CASE_ROWS,
        *[(i * 37 % 300 + 10, generate_text(i, 30)) for i in range(300)],
    ]
    encode = load_vocabulary(BYTE_VOCABULARY).encode_whole

    manifest = write_token_files(
        make_edge_case_documents(spark, rows), target, BYTE_VOCABULARY, 0, 1000
    )
    Path(target, "left-by-a-lost-executor.tokens").write_bytes(b"\1\2")
    stored_rows = sorted(
        collect_tuples(
            read_token_files(spark, target), "start", "n_tokens", "doc_id", "ids"
        )
    )

    starts, sizes, doc_ids, packed_ids = zip(*stored_rows)
    assert manifest.count() > 8 and list(starts) == [0, *accumulate(sizes)][:-1]
    assert list(doc_ids) == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert Counter(
        zip(doc_ids, (tuple(unpack_token_ids(ids)) for ids in packed_ids))
    ) == Counter((doc_id, (*encode(text or ""), 0)) for doc_id, text in rows)


@pytest.mark.parametrize(("end_id", "width"), [(0, "<u2"), (70_000, "<u4")])
def test_shard_is_flat_array_with_random_access(spark, target, end_id, width):
    expected = [*load_vocabulary(BYTE_VOCABULARY).encode_whole("Hello there"), end_id]
    write_token_files(
        documents(spark, [(5, "Hello there")] * 3), target, BYTE_VOCABULARY, end_id
    )
    (path,) = Path(target).glob("*.tokens")

    shard = TokenShard(pa.memory_map(str(path)))

    assert np.fromfile(path, width, 3 * len(expected)).tolist() == expected * 3
    assert (len(shard), shard.documents(1, 2)[0].tolist()) == (3, expected)
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(pa.BufferReader(path.read_bytes()[:-1]))


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, target):
    assert write_token_files(documents(spark, []), target, BYTE_VOCABULARY, 0).isEmpty()
    assert read_token_files(spark, target).isEmpty()

    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), target, BYTE_VOCABULARY, 0)
