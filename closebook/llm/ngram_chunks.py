"""Per-task steps of stupid-backoff scoring: explode texts into n-grams and aggregate their scores.

A *chunk* is a few megabytes of documents, stored as word hashes. It explodes into one row per
distinct n-gram, with its count. An n-gram's `place` packs the chunk id with its *slot*, the word
position at which its first occurrence ends. This avoids shuffling the n-gram back with its total,
and no step has to sort n-grams it does not need just to assign indexes to the others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.ragged import Ragged
from closebook.llm.tasks import record_batch
from closebook.llm.words import hash_ngrams, hash_words, mix_hashes, split_words

CHUNK_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "codes": pa.binary(),
        "word_hashes": pa.binary(),
    }
)
NGRAM_SCHEMA = pa.schema(
    [pa.field(name, pa.int64(), False) for name in ("ngram", "count", "place")]
)
SLOT_BITS = 32
BUNDLE_SCHEMA = pa.schema(
    {"chunk": pa.int32(), "slots": pa.binary(), "totals": pa.binary()}
)
TOTALS_SCHEMA = pa.schema(
    {"chunk": pa.int32(), "has_total": pa.binary(), "totals": pa.binary()}
)
SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_backoffs": pa.int64(),
        "n_unseen": pa.int64(),
        "log10_score": pa.float64(),
    }
)
_CELLS_PER_TOTAL = 32


def make_chunk(doc_ids: pa.Array, texts: pa.Array) -> list:
    """Encode a batch of documents as one CHUNK_SCHEMA row."""
    codes, distinct_words = split_words(pc.utf8_lower(texts))
    packed = _pack_byte_planes(codes.values)
    hashes = hash_words(distinct_words).tobytes()
    return [
        [len(codes.values)],
        [doc_ids.to_pylist()],
        [codes.lengths],
        [packed],
        [hashes],
    ]


def explode_ngrams(chunk: dict, order: int, share: int, shares: int) -> pa.RecordBatch:
    """Return the chunk's NGRAM_SCHEMA rows for partition `share` of `shares` equal hash ranges.

    `place` is -1 if the chunk is not scored. If the chunk includes the totals of its `shorter`
    n-grams, nearly all n-grams whose prefix or suffix occurs in no other chunk are pruned, since
    they cannot occur in another chunk either.
    """
    if order == 1:
        ngrams, counts, slots = _count_words(chunk, share, shares)
    else:
        ngrams, counts, slots = _count_ngrams(chunk, order, share, shares)
    places = np.where(chunk["is_scored"], (chunk["chunk"] << SLOT_BITS) + slots, -1)
    return record_batch(
        NGRAM_SCHEMA, [ngrams.view(np.int64), counts * chunk["is_counted"], places]
    )


def bundle_totals(
    joined: Iterator[pa.RecordBatch], rows: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Group joined (`place`, `total`) pairs by chunk into BUNDLE_SCHEMA rows.

    About `rows` input rows are buffered at a time, and each flush emits one row per chunk. This is
    a partial aggregation, so the output never has more rows than the input.
    """
    buffer, buffered_rows = [], 0
    for batch in joined:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield _bundle_by_chunk(pa.concat_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _bundle_by_chunk(pa.concat_batches(buffer))


def gather_totals(bundles: pa.Table) -> pa.Table:
    """Merge a chunk's bundles into one TOTALS_SCHEMA row: a slot bitmap and the packed totals."""
    slots = Ragged.of_binary(bundles["slots"], np.uint32).values.astype(np.int64)
    has_total = np.zeros(slots.max() + 1, bool)
    totals = np.empty(len(has_total), np.int64)
    has_total[slots], totals[slots] = (
        True,
        Ragged.of_binary(bundles["totals"], np.int64).values,
    )
    bitmap = np.packbits(has_total).tobytes()
    packed = _pack_byte_planes(totals.compress(has_total))
    return pa.table([bundles["chunk"][:1], [bitmap], [packed]], schema=TOTALS_SCHEMA)


def score_chunk(
    chunk: dict,
    joined: pa.Table,
    corpus_words: int,
    max_order: int,
    backoff_factor: float,
) -> pa.Table:
    """Return one SCORE_SCHEMA row per document, given the chunk's totals for each `order`."""
    words = _words(chunk)
    doc_indices = words.rows().astype(np.int32)
    positions = words.places()
    context_counts = np.repeat(
        corpus_words - words.lengths * chunk["is_counted"], words.lengths
    )
    ratio = 1 / (context_counts + 1)
    matched_order = np.zeros(len(positions), np.int32)
    is_seen = np.ones(len(positions), bool)
    for order in range(1, max_order + 1):
        # An n-gram can only have been seen if both its prefix and its suffix were.
        candidates = np.flatnonzero(
            is_seen & np.roll(is_seen, 1) & _ends_whole_ngram(words, order)
        )
        _, ends = positions_by_key(hash_ngrams(words, order), candidates)
        counts = _totals_by_slot(
            joined.filter(pc.field("order") == order).to_pylist(), len(positions)
        )
        totals = counts.take(_first_per_row(ends))
        chunk_counts = ends.lengths
        in_doc_counts = 0
        if chunk["is_counted"]:
            # N-grams unique to this chunk are not in the count table.
            totals = np.maximum(totals, chunk_counts)
            in_doc_counts = _count_within_document(ends, doc_indices)
        counts[ends.values] = np.repeat(totals, chunk_counts) - in_doc_counts
        is_seen = counts > 0
        np.divide(counts, context_counts, out=ratio, where=is_seen)
        matched_order += is_seen
        context_counts = np.roll(counts, 1)
    backoffs = np.minimum(positions + 1, max_order) - matched_order
    scores = np.log10(ratio) + backoffs * np.log10(backoff_factor)
    sums = map(words.sum, [backoffs, (matched_order == 0).astype(np.int64), scores])
    return pa.Table.from_batches(
        [record_batch(SCORE_SCHEMA, [chunk["doc_ids"], words.lengths, *sums])]
    )


def positions_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, Ragged]:
    """Return the distinct uint64 `keys` at `positions` and each key's positions, both ascending.

    Sorting values is many times faster than an argsort, so each position is packed into the low
    bits of its key. The few keys that differ only in those bits are reordered afterwards.
    """
    position_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys.take(positions)
    packed &= ~position_mask
    packed |= positions.view(np.uint64)
    packed.sort()
    packed &= position_mask
    positions = packed.view(np.int64)
    keys = keys.take(positions)
    if (keys[1:] < keys[:-1]).any():
        sort_indices = np.argsort(keys, stable=True)
        positions = positions[sort_indices]
        keys = keys[sort_indices]
    offsets = np.flatnonzero(_run_boundaries(keys))
    return keys.take(offsets[:-1]), Ragged(positions, offsets)


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return a mask of where each run of equal values starts, plus a trailing end sentinel."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary


def _count_words(chunk: dict, share: int, shares: int) -> tuple[np.ndarray, ...]:
    """Return the hashes, counts and slots of the words in one hash partition.

    Words are dictionary-encoded, so no sort is needed.
    """
    codes, hashes = _read_word_codes(chunk)
    slots = np.full(len(hashes), len(codes))
    np.minimum.at(slots, codes, np.arange(len(codes)))
    mask = _is_in_hash_partition(hashes, share, shares)
    return hashes[mask], np.bincount(codes)[mask], slots[mask]


def _count_ngrams(
    chunk: dict, order: int, share: int, shares: int
) -> tuple[np.ndarray, ...]:
    """Return the hashes, counts and slots of the n-grams in one hash partition.

    Filtering comes first, so excluded n-grams are never sorted.
    """
    words = _words(chunk)
    hashes = hash_ngrams(words, order)
    mask = _ends_whole_ngram(words, order) & _is_in_hash_partition(
        hashes, share, shares
    )
    if chunk["is_scored"] and "shorter" in chunk:
        may_be_shared = _may_have_total(
            hash_ngrams(words, order - 1), chunk["shorter"] or []
        )
        mask &= may_be_shared & np.roll(may_be_shared, 1)
    ngrams, ends = positions_by_key(hashes, np.flatnonzero(mask))
    return ngrams, ends.lengths, _first_per_row(ends)


def _first_per_row(ends: Ragged) -> np.ndarray:
    return ends.values.take(ends.offsets[:-1])


def _ends_whole_ngram(words: Ragged, order: int) -> np.ndarray:
    is_end = np.ones(len(words.values), bool)
    for position in range(order - 1):
        is_end[words.offsets[:-1][words.lengths > position] + position] = False
    return is_end


def _bundle_by_chunk(joined: pa.RecordBatch) -> pa.RecordBatch:
    places = joined["place"].to_numpy().view(np.uint64)
    chunk_keys, rows = positions_by_key(
        places >> SLOT_BITS << SLOT_BITS, np.arange(len(places))
    )
    columns = places.astype(np.uint32), joined["total"].to_numpy()
    bundles = [
        Ragged(column[rows.values], rows.offsets).to_binary() for column in columns
    ]
    return record_batch(BUNDLE_SCHEMA, [chunk_keys >> SLOT_BITS, *bundles])


def _may_have_total(hashes: np.ndarray, joined: list[dict]) -> np.ndarray:
    """Flag the `hashes` that match one at a slot with a total, with 2-3% false positives.

    This is a single-hash Bloom filter, so it needs no sort. Equal hashes get the same result, so
    an n-gram is counted at all of its positions or none, and a false positive only adds a row.
    """
    slot_arrays = [_unpack_slots(row) for row in joined]
    n_bits = (_CELLS_PER_TOTAL * sum(map(len, slot_arrays)) + 1).bit_length()
    buckets = (mix_hashes(hashes) >> (64 - n_bits)).view(np.int64)
    bitmap = np.zeros(2**n_bits, bool)
    for slots in slot_arrays:
        bitmap[buckets.take(slots)] = True
    return bitmap.take(buckets)


def _totals_by_slot(joined: list[dict], n_words: int) -> np.ndarray:
    """Return a dense array of totals indexed by slot, with 0 where there is no total."""
    totals = np.zeros(n_words, np.int64)
    for row in joined:
        slots = _unpack_slots(row)
        totals[slots] = _unpack_byte_planes(row["totals"], len(slots), np.int64)
    return totals


def _unpack_slots(totals: dict) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(totals["has_total"], np.uint8)).view(bool)
    )


def _is_in_hash_partition(hashes: np.ndarray, share: int, shares: int) -> np.ndarray:
    min_hash = 2**64 * share // shares
    max_hash = 2**64 * (share + 1) // shares - 1
    return (hashes >= np.uint64(min_hash)) & (hashes <= np.uint64(max_hash))


def _count_within_document(ends: Ragged, doc_indices: np.ndarray) -> np.ndarray:
    """For each n-gram end position in `ends`, count that n-gram's occurrences in its document."""
    is_boundary = _run_boundaries(doc_indices.take(ends.values))
    is_boundary[ends.offsets] = True
    counts = np.diff(np.flatnonzero(is_boundary))
    return np.repeat(counts, counts)


def _read_word_codes(chunk: dict) -> tuple[np.ndarray, np.ndarray]:
    codes = _unpack_byte_planes(chunk["codes"], chunk["n_words"], np.int32)
    return codes, np.frombuffer(chunk["word_hashes"], np.uint64)


def _words(chunk: dict) -> Ragged:
    codes, hashes = _read_word_codes(chunk)
    return Ragged.of_lengths(hashes.take(codes), chunk["lengths"])


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress `values`. The mostly zero high bytes compress better together."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return pa.compress(planes, "zstd", asbytes=True)


def _unpack_byte_planes(packed: bytes, count: int, dtype: type) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(packed, itemsize * count, "zstd"), np.uint8)
    return np.stack(planes.reshape(itemsize, -1), axis=1).view(dtype).ravel()
