"""Equi-joins that tolerate skewed join keys.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs
come directly from a shuffle and no downstream operator relies on the join's partitioning. A
`distinct` or `groupBy` on the join key immediately before or after the join silently disables
this. The joins here always produce a plan that AQE can split. Broadcast decisions are left to
Spark, based on input size.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from closebook.functions.names import quote_identifiers
from closebook.sources.scratch import materialize

JoinKeys = str | Sequence[str]


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, on, how)`, with a plan that lets AQE split skewed partitions.

    Adding the key's hash to the join keys leaves the result unchanged, but gives the join a
    partitioning that adjacent operators cannot reuse. The hash comes first because it sorts faster
    than codes with a common prefix. The keys must have the same types on both sides.
    """
    keys = _names(on)
    key_hash = F.hash(*keys)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def star_join(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join `df` to each table in `dimensions`, a mapping of join key to DataFrame.

    Equivalent to chaining `skew_safe_join`. Spark re-analyses the whole plan after every
    transformation, so this applies one transformation to it per table instead of three.
    """
    temp_cols = []
    for key, dim in dimensions.items():
        value_cols = quote_identifiers(name for name in dim.columns if name != key)
        dim = dim.selectExpr(
            f"hash({key}) AS _hash_{key}", f"{key} AS _other_{key}", *value_cols
        )
        df = df.join(dim, F.expr(f"hash({key}) = _hash_{key} AND {key} = _other_{key}"))
        temp_cols += [f"_hash_{key}", f"_other_{key}"]
    return df.drop(*temp_cols)


def skew_safe_left_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Left-join two DataFrames, tolerating skewed keys in `right`.

    Spark cannot split the nullable side of an outer join, so unmatched rows are computed
    separately and unioned with the inner join.
    """
    unmatched = anti_join(left, right, on)
    return skew_safe_join(left, right, on).unionByName(
        unmatched, allowMissingColumns=True
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: JoinKeys, columns: Iterable[str]
) -> DataFrame:
    """Inner-join `df` to `lookup`, adding the requested `columns` that exist in `lookup`.

    `lookup` is first projected to the join keys and these columns and deduplicated, so duplicate
    rows and unused columns cannot cause fan-out.
    """
    return skew_safe_join(df, select_distinct(lookup, on, columns), on)


def select_distinct(df: DataFrame, on: JoinKeys, columns: Iterable[str]) -> DataFrame:
    """Select the join keys and the requested `columns` that exist in `df`, then deduplicate."""
    keys, columns = _names(on), set(columns)
    value_cols = [name for name in df.columns if name in columns and name not in keys]
    return df.select(*keys, *value_cols).distinct()


def semi_join(df: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of `df` whose join key exists in `other`."""
    return skew_safe_join(df, other.select(*_names(on)).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of `df` whose join key is null or missing from `other`."""
    return skew_safe_join(df, other.select(*_names(on)).distinct(), on, "left_anti")


def mark_matches(
    df: DataFrame, other: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's join key exists in `other`."""
    other_keys = other.select(*_names(on)).distinct().withColumn(flag_col, F.lit(True))
    return skew_safe_join(df, other_keys, on, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def null_safe_filter_join(
    df: DataFrame, other: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    """Perform a "left_semi" or "left_anti" join using null-safe key equality."""
    keys = _names(on)
    other_keys = other.select(
        [F.col(key).alias(f"_other_{key}") for key in keys]
    ).distinct()
    return df.join(
        other_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, tile_rows: int = 1_000
) -> DataFrame:
    """Perform a salted inner join for many-to-many keys.

    AQE detects skew by input size, so it misses keys whose modest input produces a huge output.
    Here each key is salted into buckets of about `tile_rows` rows per side, and each bucket pair
    is joined independently. The keys that need salting are materialized, so Spark knows whether
    it can broadcast them. Both inputs are scanned twice, the first time for their keys only.
    """
    keys = _names(on)
    bucket_counts = materialize(
        _count_salt_buckets(left, keys, tile_rows, "_left_bands")
        .join(_count_salt_buckets(right, keys, tile_rows, "_right_bands"), keys)
        .where(F.col("_left_bands") * F.col("_right_bands") > 1),
        "tiled-keys",
    )
    left = _salt_and_replicate(
        left, bucket_counts, keys, own="_left_bands", across="_right_bands"
    )
    right = _salt_and_replicate(
        right, bucket_counts, keys, own="_right_bands", across="_left_bands"
    )
    salt_cols = ["_left_bands", "_right_bands"]
    return skew_safe_join(left, right, [*keys, *salt_cols]).drop(*salt_cols)


def _count_salt_buckets(
    df: DataFrame, keys: list[str], tile_rows: int, output_col: str
) -> DataFrame:
    return df.groupBy(*keys).agg(F.ceil(F.count("*") / tile_rows).alias(output_col))


def _salt_and_replicate(
    df: DataFrame, bucket_counts: DataFrame, keys: list[str], own: str, across: str
) -> DataFrame:
    """Hash each row into a salt bucket, and replicate it for every bucket of the other side."""
    hashable_cols = quote_identifiers(
        f.name for f in df.schema if isinstance(f.dataType, AtomicType)
    )
    return (
        skew_safe_join(df, bucket_counts, keys, "left")
        .withColumn(own, F.pmod(F.xxhash64(*hashable_cols), _coalesce_to_one(own)))
        .withColumn(
            across, F.explode(F.sequence(F.lit(0), _coalesce_to_one(across) - 1))
        )
    )


def _coalesce_to_one(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(1))


def _names(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
