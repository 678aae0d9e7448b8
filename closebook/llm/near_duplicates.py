"""Near-duplicate detection using MinHash LSH with tensored banding and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Bucket keys are formed from every pair of a left and a right half key. Half keys unique to one
   representative cannot collide, so they are dropped before pairing.
3. Each document is compared only with its hub, the most central document in any of its buckets.
   This connects nearly all of a group of any size with one comparison per member.
4. Buckets that still span multiple connected components are resolved iteratively, until every
   candidate pair is decided. Members of the same component are never compared.

Parity sketches, sized to the sets, prune most of those pairs as provably below the threshold. Every
edge is verified against the full shingle sets. Bucket sizes are not capped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.components import label_components
from closebook.llm.confirmation import confirmed
from closebook.llm.documents import (
    join_deduplicated_documents,
    row_key,
    sanitize_text,
    drop_flagged_rows,
)
from closebook.llm.minhash import (
    PARITY_WORDS,
    SIGNATURE_SCHEMA,
    SimilarityConfig,
    compute_signatures,
)
from closebook.llm.tasks import releasing_shuffles, make_text_udf
from closebook.operators.joins import skew_safe_join
from closebook.operators.pruning import BloomFilter
from closebook.sources.scratch import materialize

_PIVOT_GROWTH = 32
_TILE_MEMBERS = 4096
_SAMPLING_BUCKETS = 2**20
# Shuffling one extra member row costs about as much as comparing this many pairs.
_PAIRS_PER_ROW = 50
_SKETCH_COLUMNS = ("n_shingles", "parity", "wide_parity")


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and the `row` key for each row.

    `component_id` is the smallest id in the connected component, and only that id is kept. Texts
    are not truncated. Null texts and texts without words have no shingles and match nothing. Rows
    that share an id are treated as one document, which can match through any of its texts. Rows
    with a null id match nothing and are kept with a null component. Extra columns are ignored, and
    empty input returns an empty result.
    """
    texts = docs.select(row_key(docs), sanitize_text()).toDF("row", "text")
    signature_udf = make_text_udf(
        lambda batch: compute_signatures(batch, config), SIGNATURE_SCHEMA
    )
    signatures = texts.select("row", signature_udf("text").alias("signature")).select(
        "row", "signature.*"
    )
    signatures = materialize(signatures, "signatures")
    with releasing_shuffles(docs.sparkSession):
        representatives = materialize(
            _deduplicate_by_fingerprint(signatures), "originals"
        )
        groups = _with_component_ids(
            representatives, _find_components(representatives, texts, config)
        )
    doc_id = F.col("row.doc_id")
    component_id = F.when(doc_id.isNotNull(), F.coalesce("component_id", doc_id))
    return skew_safe_join(
        signatures, groups.select("fingerprint", "component_id"), "fingerprint", "left"
    ).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        "row",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated to one, even if the id is null.
    """
    row_counts = group_near_duplicates(docs, config).groupBy("row", "kept").count()
    duplicates = materialize(
        row_counts.where(~F.col("kept") | (F.col("count") > 1)), "copied-rows"
    )
    exact_duplicates = materialize(
        duplicates.where("kept").select("row"), "repeated-rows"
    )
    return drop_flagged_rows(docs, duplicates).union(
        join_deduplicated_documents(docs, exact_duplicates).select("document.*")
    )


def _deduplicate_by_fingerprint(signatures: DataFrame) -> DataFrame:
    signature_aggs = [
        F.first(name).alias(name) for name in ("half_keys", *_SKETCH_COLUMNS)
    ]
    return (
        signatures.where((F.col("n_shingles") > 0) & F.col("row.doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("row").alias("row"), *signature_aggs)
        .withColumn("doc_id", F.col("row.doc_id"))
    )


def _find_components(
    representatives: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return connected component labels for the representatives that have a near duplicate."""
    half_keys = materialize(
        _shared_half_keys(representatives, between="doc_id"), "half-keys"
    )
    doc_hubs = materialize(_find_hubs(half_keys), "hubs")
    candidate_texts = BloomFilter(doc_hubs, "doc_id").sift(
        texts.select("*", "row.doc_id")
    )
    candidates = (
        doc_hubs.join(half_keys, "doc_id")
        .join(representatives.select("doc_id", "row", *_SKETCH_COLUMNS), "doc_id")
        .hint("shuffle_hash")
        .join(candidate_texts.drop("doc_id"), "row")
        .dropDuplicates(["row"])
    )
    candidates = materialize(candidates, "candidates")
    hub_pairs = candidates.where(F.col("doc_id") != F.col("hub")).select(
        "doc_id", "hub"
    )
    labels = label_components(confirmed(hub_pairs, candidates, config))

    members = _multi_component_bucket_members(candidates, labels)
    n_pivots = _PIVOT_GROWTH
    while True:
        members = materialize(
            _with_pivots(_with_component_ids(members, labels), n_pivots), "contested"
        )
        pairs = _pivot_pairs(members, config.percent)
        edges = materialize(confirmed(pairs, candidates, config), "late-links")
        if not edges.isEmpty():
            labels = label_components(labels.union(edges))
        members = members.where(~F.col("is_pivot"))
        if members.where("is_outsider").isEmpty():
            return labels
        members = members.drop("component_id", "tiles", "is_outsider", "is_pivot")
        n_pivots *= _PIVOT_GROWTH


def _with_component_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    component_id = F.coalesce("component_id", "doc_id")
    return rows.join(labels, "doc_id", "left").withColumn("component_id", component_id)


def _sampling_bucket() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_BUCKETS))


def _join_exploded(exploded: DataFrame, key_stats: DataFrame, key: str) -> DataFrame:
    """Use a sort-merge join, since Spark underestimates exploded data and might broadcast it."""
    return skew_safe_join(exploded, key_stats.hint("merge"), key)


def _find_multivalued_keys(rows: DataFrame, key: str, between: str) -> DataFrame:
    """Return the keys with multiple distinct values in column `between`, and their row `count`."""
    key_stats = rows.groupBy(key).agg(F.count("*"), F.min(between) < F.max(between))
    return key_stats.toDF(key, "count", "is_mixed").where("is_mixed").drop("is_mixed")


def _shared_half_keys(rows: DataFrame, between: str) -> DataFrame:
    """Return each document's `lefts` and `rights` shared with another value of column `between`.

    The centrality score `central` increases with the number of documents sharing those half keys.
    """
    group_cols = dict.fromkeys(["doc_id", between])
    half_keys = rows.select(*group_cols, F.explode("half_keys").alias("half"))
    is_left = F.col("half") % 2 == 0
    return (
        _join_exploded(
            half_keys, _find_multivalued_keys(half_keys, "half", between), "half"
        )
        .groupBy(*group_cols)
        .agg(
            F.collect_set(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_set(F.when(~is_left, F.col("half"))).alias("rights"),
            (F.sum("count") * _SAMPLING_BUCKETS + _sampling_bucket()).alias("central"),
        )
    )


def _explode_lsh_buckets(rows: DataFrame) -> DataFrame:
    """Explode to one row per LSH table, with its `left` half key and the full key as `bucket`."""
    return (
        rows.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .withColumn("bucket", F.col("left").bitwiseXOR(F.col("right")))
    )


def _find_hubs(half_keys: DataFrame) -> DataFrame:
    """Map each document that shares a bucket to the most central document in any of its buckets."""
    members = _explode_lsh_buckets(half_keys)
    buckets = (
        members.groupBy("bucket")
        .agg(F.max_by("doc_id", "central"), F.max("central"), F.count("*"))
        .toDF("bucket", "hub", "most_central", "size")
        .where(F.col("size") > 1)
    )
    collisions = _join_exploded(members.select("bucket", "doc_id"), buckets, "bucket")
    return collisions.groupBy("doc_id").agg(
        F.max_by("hub", "most_central").alias("hub")
    )


def _multi_component_bucket_members(
    candidates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components, with `cell` as a blocking key.

    Buckets that share a `left` half key and have mostly the same members are merged into one cell,
    so each pair is compared once across them. If merging would produce more candidate pairs than
    the separate buckets, each bucket becomes its own cell.
    """
    labelled = _with_component_ids(candidates, labels).withColumn(
        "half_keys", F.concat("lefts", "rights")
    )
    half_keys = materialize(
        _shared_half_keys(labelled, between="component_id"), "contested-keys"
    )
    members = _explode_lsh_buckets(half_keys).select(
        "bucket", "left", "doc_id", "component_id"
    )
    buckets_by_left = materialize(
        _join_exploded(
            members, _find_multivalued_keys(members, "bucket", "component_id"), "bucket"
        )
        .groupBy("doc_id", "left")
        .agg(F.collect_list("bucket"), F.sum(F.col("count") + float(_PAIRS_PER_ROW)))
        .toDF("doc_id", "left", "buckets", "cost_apart"),
        "contested-buckets",
    )
    is_split = F.avg("cost_apart") < F.count("*") + _PAIRS_PER_ROW
    cells = F.when(F.col("is_split"), F.col("buckets")).otherwise(F.array("left"))
    return (
        _join_exploded(
            buckets_by_left,
            buckets_by_left.groupBy("left").agg(is_split.alias("is_split")),
            "left",
        )
        .join(half_keys.select("doc_id", "lefts", "rights"), "doc_id")
        .join(candidates.select("doc_id", *_SKETCH_COLUMNS), "doc_id")
        .select(
            "doc_id",
            "left",
            F.explode(cells).alias("cell"),
            "lefts",
            "rights",
            *_SKETCH_COLUMNS,
        )
    )


def _with_pivots(members: DataFrame, n_pivots: int) -> DataFrame:
    """Filter to cells with multiple components and sample about `n_pivots` pivots from each.

    Pivots are sampled from outside the largest component, compared with all other members and then
    removed. A cell is resolved once every member outside that component has been a pivot or merged
    into it. Starting with few pivots lets a large group missed by the hub pass merge without an
    all-pairs comparison.
    """
    component_sizes = members.groupBy("cell", "component_id").count()
    unresolved_cells = (
        component_sizes.groupBy("cell")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "component_id")).alias("main"),
        )
        .withColumn("outsiders", F.col("size") - F.col("main.count"))
        .where(F.col("outsiders") > 0)
    )
    is_outside_main = F.col("component_id") != F.col("main.component_id")
    return _join_exploded(members, unresolved_cells, "cell").select(
        *members.columns,
        F.ceil(F.col("size") / _TILE_MEMBERS).alias("tiles"),
        is_outside_main.alias("is_outsider"),
        (
            is_outside_main
            & (_sampling_bucket() / _SAMPLING_BUCKETS * F.col("outsiders") < n_pivots)
        ).alias("is_pivot"),
    )


def _pivot_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pair each pivot with potential near duplicates from other components in its buckets.

    Skewed cells are salted: members are split into tiles and pivots are replicated to every tile.
    Each pair is emitted only in the cell of its first shared bucket.
    """
    salted_members = members.withColumn(
        "tile", _sampling_bucket() % F.col("tiles")
    ).alias("mate")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    pivots = members.where("is_pivot").withColumn("tile", all_tiles).alias("pivot")
    left = F.array_min(F.array_intersect("pivot.lefts", "mate.lefts"))
    right = F.array_min(F.array_intersect("pivot.rights", "mate.rights"))
    # Signatures compress so well that Spark might underestimate their size and broadcast them.
    return (
        pivots.hint("merge")
        .join(salted_members, ["cell", "tile"])
        .where(F.col("pivot.component_id") != F.col("mate.component_id"))
        .where(~F.col("mate.is_pivot") | (F.col("pivot.doc_id") < F.col("mate.doc_id")))
        .where(_may_be_similar(_differing_bits(), percent))
        .where(right.isNotNull() & F.col("cell").isin(left, left.bitwiseXOR(right)))
        .where(_may_be_similar(_differing_wide_bits(), percent))
        .select("mate.doc_id", "pivot.doc_id")
    )


def _may_be_similar(hamming_distance: Column, percent: int) -> Column:
    """Return false only if set sizes or parity bits prove the pair is below the threshold."""
    pivot_size = F.col("pivot.n_shingles")
    mate_size = F.col("mate.n_shingles")
    min_symmetric_diff = F.greatest(hamming_distance, F.abs(pivot_size - mate_size))
    return min_symmetric_diff * (100 + percent) <= (pivot_size + mate_size) * (
        100 - percent
    )


def _differing_bits() -> Column:
    bit_counts = (
        f"bit_count(pivot.parity[{n}] ^ mate.parity[{n}])" for n in range(PARITY_WORDS)
    )
    return F.expr(" + ".join(bit_counts))


def _differing_wide_bits() -> Column:
    """Return the Hamming distance between wide sketches, or null if they cannot be compared.

    A sketch twice the size of the other is XOR-folded to match.
    """
    pivot_sketch = F.col("pivot.wide_parity")
    mate_sketch = F.col("mate.wide_parity")
    size = F.least(F.size(pivot_sketch), F.size(mate_sketch))

    def add_word_distance(acc: Column, index: Column) -> Column:
        upper_word = F.coalesce(
            F.get(pivot_sketch, index + size),
            F.get(mate_sketch, index + size),
            F.lit(0),
        )
        return acc + F.bit_count(
            pivot_sketch[index].bitwiseXOR(mate_sketch[index]).bitwiseXOR(upper_word)
        )

    are_comparable = (size > 0) & (
        F.size(pivot_sketch) + F.size(mate_sketch) <= 3 * size
    )
    return F.when(
        are_comparable,
        F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add_word_distance),
    )
