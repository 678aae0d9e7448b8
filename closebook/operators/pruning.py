"""Pre-join filters that prune most of a large table before it is shuffled.

Each allows false positives but no false negatives, so none of them changes a join's result.
"""

from heapq import nlargest
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_RANGES = 8
# A gap that saves less than this fraction of a scan is not worth an extra range.
_MIN_GAP_FRACTION = 0.05
# Ids are bucketed by log distance from a reference id, with this many buckets per doubling.
_GROUPS_PER_DOUBLING = 16
# Each key sets this many bits, all in one 64-bit word of the Bloom filter.
_BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter on a join key that can be broadcast regardless of the key's cardinality.

    It is a sparse table of at most `2**address_bits` words. Empty words are omitted, so a filter
    with few keys is small. It is built lazily, once per query, and reused within that query.
    The default false positive rate is 1 in 20,000 with a million keys, and 1 in 30 with 16
    million. Far beyond that, the filter gradually saturates and stops dropping rows.
    """

    def __init__(self, rows: DataFrame, key: str, address_bits: int = 21) -> None:
        shifts = (
            f"int(shiftright(xxhash64({key}), {6 * n}) & 63)"
            for n in range(_BITS_PER_KEY)
        )
        mask = " | ".join(f"shiftleft(1L, {shift})" for shift in shifts)
        address = f"shiftrightunsigned(xxhash64({key}), {64 - address_bits})"
        by_address = rows.groupBy(F.expr(f"{address} AS _bloom_address"))
        self._words = F.broadcast(
            by_address.agg(F.expr(f"bit_or({mask}) AS _bloom_word"))
        )
        self._may_hold = F.expr(
            f"{address} = _bloom_address AND (({mask}) & ~_bloom_word) = 0"
        )

    def sift(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key may be in the filter, without shuffling them.

        The key column must have the same name and type as the one used to build the filter.
        """
        return rows.join(self._words, self._may_hold, "left_semi")

    def rejects(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` that `sift` drops, whose keys are definitely not in the filter."""
        return rows.join(self._words, self._may_hold, "left_anti")


def should_prune(*tables: DataFrame) -> bool:
    """Return whether any of the stored `tables` is too large to broadcast, or of unknown size.

    Building a filter takes an extra pass, which is slower than a full scan of a smaller table.
    Sizes come from the optimizer's statistics, so no Spark job is triggered.
    """
    threshold = (
        tables[0]
        .sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plans = (table._jdf.queryExecution().optimizedPlan() for table in tables)
    return any(plan.stats().sizeInBytes() > threshold for plan in plans)


def build_key_bound_filters(rows: DataFrame, *keys: str) -> list[Column]:
    """Build a min/max filter for each id column from its values in `rows`.

    Ids are usually assigned chronologically, so one month's ids span a narrow range and a scan
    skips the files and row groups outside it. The bounds are computed in a single pass when the
    query runs.
    """
    min_max = rows.selectExpr(
        f"array({', '.join(f'min({k}), max({k})' for k in keys)}) AS ends"
    )
    # Spark would merge scalar subqueries that select columns of one row, and then push none of them
    # down to the scan. Subqueries that select different rows stay separate but still share a pass.
    exploded = min_max.selectExpr("posexplode(ends) AS (number, bound)")
    bounds = [
        exploded.where(f"number = {n}").drop("number").scalar()
        for n in range(2 * len(keys))
    ]
    return [
        F.col(key).between(*key_range)
        for key, key_range in zip(keys, batched(bounds, 2))
    ]


def build_key_range_filters(rows: DataFrame, *keys: str) -> list[Column]:
    """Build a filter for each id column with a few ranges that cover all its values in `rows`.

    Unlike `build_key_bound_filters`, this excludes the widest gaps, so an outlier gets its own
    range. It eagerly runs two small Spark jobs to find them.
    """
    ids = rows.selectExpr(f"posexplode(array({', '.join(keys)})) AS (key, id)")
    ids = ids.where("id IS NOT NULL")
    non_null_rows = rows.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    reference_ids = non_null_rows.selectExpr(*keys).first() or [0] * len(keys)
    distance = f"double(id) - array({', '.join(map(str, reference_ids))})[key]"
    bucket = (
        f"sign({distance}) * ceil(log2(1 + abs({distance})) * {_GROUPS_PER_DOUBLING})"
    )
    intervals = (
        ids.groupBy("key", F.expr(bucket)).agg(F.min("id"), F.max("id")).collect()
    )
    return [
        _build_range_predicate(
            key,
            sorted(
                (low, high) for key_index, _, low, high in intervals if key_index == i
            ),
        )
        for i, key in enumerate(keys)
    ]


def _build_range_predicate(key: str, intervals: list[tuple[int, int]]) -> Column:
    if not intervals:
        return F.lit(False)
    gaps = [
        (upper[0] - lower[1], lower[1], upper[0])
        for lower, upper in pairwise(intervals)
    ]
    bounds = [intervals[0][0], intervals[-1][1]]
    covered = intervals[-1][1] - intervals[0][0]
    for width, *gap_bounds in nlargest(_MAX_RANGES - 1, gaps):
        if width > max(covered * _MIN_GAP_FRACTION, 1):
            bounds = bounds + gap_bounds
            covered = covered - width
    ranges = batched(sorted(bounds), 2)
    return F.expr(
        " OR ".join(f"{key} >= {low}L AND {key} <= {high}L" for low, high in ranges)
    )
