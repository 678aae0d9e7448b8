"""Hierarchical packing of documents into training sequences of several lengths.

Documents are hash-partitioned into fixed-size pools, and each pool is packed independently:

1. Each document is assigned to the shortest tier it fits. A document that exceeds every tier is
   first split into full windows of the longest tier and a remainder.
2. Tiers are packed from longest to shortest. Each window starts with the longest remaining piece.
3. A window's remaining space is filled from its own and shorter tiers, preferring exact fits. If no
   whole piece fits, one is split, so only a pool's last window needs padding.
4. A tier's sequences are batched into steps with equal token counts, and distributed across each
   step's ranks to roughly balance attention cost.

Sequences that do not fill a step within their pool are then batched the same way across all pools,
so only the final step of each tier can be incomplete.

Based on Yao et al., "Hierarchical Balance Packing", 2025.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.llm.documents import (
    select_id_and_text,
    join_deduplicated_documents,
    row_key,
)
from closebook.llm.ragged import Ragged
from closebook.llm.tasks import broadcast, repartition_groups_round_robin, record_batch
from closebook.llm.vocabularies import load_vocabulary
from closebook.operators.ordering import with_running_total
from closebook.sources.scratch import materialize

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "tier": pa.int32(),
        "step_id": pa.int64(),
        "rank": pa.int32(),
        "ids": pa.binary(),
    }
)
# Per-row overhead added to the text size, so that empty texts also count towards a pool's size.
_ROW_BYTES = 128
_POOL_SHIFT = 32


@dataclass(frozen=True)
class PackingLayout:
    """Context sizes for packing. Each of `ranks` devices processes `tiers[-1]` tokens per step."""

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    ranks: int = 8
    pool_bytes: int = 2**23

    def __post_init__(self) -> None:
        if not self.tiers or any(
            low >= high for low, high in pairwise((0, *self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if any(self.tiers[-1] % tier for tier in self.tiers):
            raise ValueError(
                "every tier must divide the longest, or steps cannot be equal"
            )
        if min(self.ranks, self.pool_bytes) < 1:
            raise ValueError("ranks and pool_bytes must be positive")


class _Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    layout: PackingLayout = PackingLayout(),
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every token belongs to exactly one piece. A piece covers `length` tokens from position `start`
    of its document's `doc_tokens` tokens, the last of which is `end_id`. It is placed at `offset`
    in `sequence_id`, a window of `tier` tokens that device `rank` trains on in `step_id`. `ids`
    holds the token ids as little-endian uint32. Sequence and step ids are unique but not
    consecutive.

    Texts are shuffled once. The result is independent of row order and partitioning; ties are
    broken by id and text. A null or empty text encodes to just `end_id`. Duplicate rows and rows
    with a null id are all packed, and are spread evenly across pools. Other columns are ignored,
    and empty input returns no rows. A very long text simply produces many pieces.
    """
    return complete_steps(pack_pools(docs, vocabulary, end_id, layout), layout)


def pack_pools(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    layout: PackingLayout = PackingLayout(),
) -> DataFrame:
    """Pack each pool independently. Pieces in incomplete steps get a null `step_id` and `rank`."""
    vocab_broadcast = broadcast(docs.sparkSession, load_vocabulary(vocabulary))

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        table = table.take(np.repeat(np.arange(len(table)), table["copies"].to_numpy()))
        ids = vocab_broadcast.value.encode_documents(table["text"], end_id)
        return _pieces(
            table["pool"][0].as_py(), table["doc_id"].combine_chunks(), ids, layout
        )

    pools = _assign_pools(select_id_and_text(docs), layout.pool_bytes).groupBy("pool")
    return pools.applyInArrow(pack_pool, from_arrow_schema(_PIECE_SCHEMA))


def complete_steps(
    pieces: DataFrame, layout: PackingLayout = PackingLayout()
) -> DataFrame:
    """Batch the sequences that `pack_pools` left unassigned into new steps with negative ids.

    `pieces` is materialized first, so drop unneeded columns before calling. Only unassigned pieces
    are shuffled.
    """
    pieces = materialize(pieces, "pieces", "zstd")
    is_unassigned = F.col("step_id").isNull()
    unassigned = pieces.where(is_unassigned).drop("step_id", "rank")
    negated_cost = -F.sum(F.col("length") * F.col("length"))
    sequences = unassigned.groupBy("tier", "sequence_id").agg(
        negated_cost.alias("ease")
    )
    sequences = materialize(
        sequences.withColumn("one", F.lit(1)), "left-over-sequences"
    )
    row_index = F.col("running_total") - 1
    rank_order = _snake_order(layout.ranks)
    step = F.floor(row_index * F.col("tier") / (layout.ranks * layout.tiers[-1]))
    steps = with_running_total(
        sequences, ["tier"], ["ease", "sequence_id"], "one"
    ).select(
        "sequence_id",
        (-F.shiftleft(F.col("tier").cast("long"), _POOL_SHIFT) + step).alias("step_id"),
        F.get(F.lit(rank_order), (row_index % len(rank_order)).cast("int")).alias(
            "rank"
        ),
    )
    return pieces.where(~is_unassigned).unionByName(
        unassigned.join(steps, "sequence_id")
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with its `ids` padded to the tier size and its piece `lengths`.

    Expects the output of `pack_documents`, which has no nulls or duplicates in the columns used
    here. Group size is bounded by the longest tier. Other columns are ignored, and empty input
    returns no rows.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("step_id", "rank", "sequence_id", "tier")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("lengths", F.col("pieces.length"))
        .withColumn(
            "ids", F.rpad(ids, F.col("tier") * 4, F.lit(pad_id.to_bytes(4, "little")))
        )
        .drop("pieces")
    )


def _assign_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign each distinct row to pools, adding `pool` and its number of `copies` in that pool.

    Duplicate rows would all hash to one pool, so they are counted first and distributed
    round-robin from that pool onwards.
    """
    size_bytes = F.sum(F.octet_length("text") + _ROW_BYTES)
    row_stats = texts.groupBy(row_key(texts)).agg(F.count("*"), size_bytes)
    row_stats = materialize(row_stats.toDF("row", "copies", "weight"), "row-weights")
    n_pools = (row_stats.select(F.sum("weight")).first()[0] or 0) // pool_bytes + 1
    duplicates = materialize(
        row_stats.where("copies > 1").drop("weight"), "repeated-rows"
    )

    unique_rows = texts.join(
        duplicates, row_key(texts) == duplicates["row"], "left_anti"
    )
    salts = F.sequence(F.lit(0), F.least("copies", F.lit(n_pools)) - 1)
    salted_rows = (
        join_deduplicated_documents(texts, duplicates)
        .withColumn("turn", F.explode(salts))
        .select(
            "document.*", "turn", F.ceil((F.col("copies") - F.col("turn")) / n_pools)
        )
    )
    rows = unique_rows.withColumns({"turn": F.lit(0), "copies": F.lit(1)}).union(
        salted_rows
    )
    pool_id = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools)) + F.col("turn")
    ) % n_pools
    return repartition_groups_round_robin(
        rows.withColumn("pool", pool_id.cast("int")).drop("turn"), "pool", n_pools
    )


def _pieces(
    pool_id: int, doc_ids: pa.Array, ids: Ragged, layout: PackingLayout
) -> pa.Table:
    sequence_ids = count(pool_id << _POOL_SHIFT)
    step_ids = count(pool_id << _POOL_SHIFT)
    records = []
    for tier, sequences in _pack_tiers(ids.lengths.tolist(), layout.tiers).items():
        sequences_per_rank = layout.tiers[-1] // tier
        for step in _balanced_steps(sequences, layout.ranks, sequences_per_rank):
            step_id, is_partial = (
                next(step_ids),
                len(step) < layout.ranks * sequences_per_rank,
            )
            for rank, sequence in step:
                sequence_id, offset = next(sequence_ids), 0
                for piece in sequence:
                    records.append(
                        (*piece, sequence_id, offset, tier, step_id, rank, is_partial)
                    )
                    offset += piece.length
    length, doc_index, start, *placement, step_id, rank, is_partial = np.array(
        records
    ).T
    placement += [pa.array(column, mask=is_partial == 1) for column in (step_id, rank)]
    slices = [
        ids.values[begin:][:size]
        for begin, size in zip(ids.offsets[doc_index] + start, length)
    ]
    piece_ids = Ragged.of_lengths(
        np.concatenate(slices, dtype="<u4"), length
    ).to_binary()
    columns = [
        doc_ids.take(doc_index),
        start,
        length,
        ids.lengths[doc_index],
        *placement,
        piece_ids,
    ]
    return pa.Table.from_batches([record_batch(_PIECE_SCHEMA, columns)])


class _PendingPieces:
    """Pieces not yet assigned to a sequence, indexed by length.

    Available lengths are tracked in a bitset and a reversed copy, so one shift and one AND find
    two lengths that sum to a gap.
    """

    def __init__(self, max_length: int) -> None:
        self._longest = max_length
        self._pieces = defaultdict(list)
        self._lengths = self._mirrored = 0

    def __bool__(self) -> bool:
        return self._lengths > 0

    def add(self, piece: _Piece) -> None:
        if not self._pieces[piece.length]:
            self._flip(piece.length)
        self._pieces[piece.length].append(piece)

    def take_longest(self) -> _Piece:
        return self._take(self._lengths)

    def take_for(self, gap: int) -> _Piece:
        """Remove and return the best piece for `gap`.

        Prefer an exact fit, then one of a pair that fits exactly, then the longest piece that
        fits. If none fits, split the shortest piece.
        """
        fit_mask = self._lengths & ((2 << gap) - 1)
        pair_mask = fit_mask & (self._mirrored >> (self._longest - gap))
        if gap % 2 == 0 and len(self._pieces[gap // 2]) == 1:
            pair_mask ^= 1 << (gap // 2)
        if fit_mask:
            return self._take(fit_mask & (1 << gap) or pair_mask or fit_mask)
        shortest = self._take(self._lengths & -self._lengths)
        self.add(_Piece(shortest.length - gap, shortest.document, shortest.start + gap))
        return shortest._replace(length=gap)

    def _take(self, length_mask: int) -> _Piece:
        piece = self._pieces[length_mask.bit_length() - 1].pop()
        if not self._pieces[piece.length]:
            self._flip(piece.length)
        return piece

    def _flip(self, length: int) -> None:
        self._lengths ^= 1 << length
        self._mirrored ^= 1 << (self._longest - length)


def _pack_tiers(
    lengths: list[int], tiers: tuple[int, ...]
) -> dict[int, list[list[_Piece]]]:
    """Bin-pack documents into sequences, grouped by tier.

    Each sequence starts with the longest pending piece and uses the shortest tier that piece fits.
    """
    pending = _PendingPieces(tiers[-1])
    sequences_by_tier = defaultdict(list)
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            pending.add(_Piece(min(tiers[-1], length - start), doc_index, start))
    while pending:
        sequence = [pending.take_longest()]
        tier = tiers[bisect_left(tiers, sequence[0].length)]
        gap = tier - sequence[0].length
        while gap and pending:
            sequence.append(pending.take_for(gap))
            gap -= sequence[-1].length
        sequences_by_tier[tier].append(sequence)
    return sequences_by_tier


def _balanced_steps(
    sequences: list[list[_Piece]], n_ranks: int, sequences_per_rank: int
) -> Iterator[list[tuple[int, list[_Piece]]]]:
    """Batch sequences of similar attention cost into steps, assigning ranks in snake order."""
    sorted_by_cost = sorted(
        sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
    )
    rank_order = _snake_order(n_ranks)
    for step in batched(sorted_by_cost, n_ranks * sequences_per_rank):
        yield [
            (rank_order[i % len(rank_order)], sequence)
            for i, sequence in enumerate(step)
        ]


def _snake_order(n_ranks: int) -> list[int]:
    return [*range(n_ranks), *reversed(range(n_ranks))]
