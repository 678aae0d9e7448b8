"""Verifies candidate document pairs by comparing their full shingle sets in tiles.

Similar texts form clusters, and a text may need to be compared with many others in its cluster. The
right side of the pairs (`anchor`) is therefore partitioned into groups that fit in task memory, and
the left side (`visitor`) is streamed against those groups in slices. Each group and slice make up a
tile, and a text is shuffled and shingled once per tile.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.llm.minhash import SimilarityConfig
from closebook.operators.joins import skew_safe_join
from closebook.sources.scratch import materialize

_TILE_SHINGLES = 2**18
_TILE_VISITORS = 256
_LINK_SCHEMA = pa.schema({"visitor": pa.int64(), "anchor": pa.int64()})


def confirmed(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the id pairs whose texts are near-duplicates.

    `candidates` provides the `text`, `n_shingles` and cluster key (`hub`) for each `doc_id`.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, anchor_shingles = None, {}
        for batch in batches:
            edges = []
            for record in (row.as_py() for row in batch.to_struct_array()):
                if record["tile"] != current_tile:
                    current_tile, anchor_shingles = record["tile"], {}
                shingles = similarity.shingles(record["text"])
                if not record["visits"]:
                    anchor_shingles.setdefault(record["doc_id"], []).append(shingles)
                edges += [
                    {"visitor": record["doc_id"], "anchor": anchor}
                    for anchor in record["anchors"]
                    if any(
                        similarity.holds(shingles, other)
                        for other in anchor_shingles[anchor]
                    )
                ]
            yield pa.RecordBatch.from_pylist(edges, _LINK_SCHEMA)

    assignments = _assign_tiles(
        materialize(pairs.toDF(*_LINK_SCHEMA.names), "pairs"), candidates
    )
    texts = candidates.select("doc_id", F.col("text").cast("binary"))
    # Small partitions can still need many comparisons, so Spark must not coalesce them by size.
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        skew_safe_join(assignments, texts, "doc_id")
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "visits")
        .mapInArrow(verify_pairs, from_arrow_schema(_LINK_SCHEMA))
    )


def _assign_tiles(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign documents to tiles, listing the `anchors` to compare each `doc_id` with per `tile`.

    `visits` is true for the streamed side and false for the side buffered in memory.
    """
    sizes = candidates.groupBy("doc_id").agg(F.min("hub"), F.sum("n_shingles"))
    anchors = (
        pairs.groupBy("anchor")
        .count()
        .join(sizes.toDF("anchor", "hub", "size"), "anchor")
    )
    clusters = anchors.groupBy("hub").agg(
        F.ceil(F.sum("size") / _TILE_SHINGLES).alias("groups"),
        F.ceil(F.max("count") / _TILE_VISITORS).alias("slices"),
    )
    tile = F.xxhash64(
        "hub",
        F.pmod(F.xxhash64("anchor"), "groups"),
        F.pmod(F.xxhash64("visitor"), "slices"),
    )
    unpivoted_pair = F.expr("stack(2, false, anchor, NULL, true, visitor, anchor)")
    return (
        skew_safe_join(pairs, skew_safe_join(anchors, clusters, "hub"), "anchor")
        .select(tile, unpivoted_pair)
        .toDF("tile", "visits", "doc_id", "anchor")
        .groupBy("tile", "visits", "doc_id")
        .agg(F.collect_list("anchor").alias("anchors"))
    )
