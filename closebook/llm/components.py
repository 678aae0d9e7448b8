"""Connected components of a document graph, each labelled with its smallest document id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.graphs import connected_components
from closebook.operators.joins import skew_safe_join
from closebook.sources.scratch import materialize


def label_components(edges: DataFrame, edges_per_task: int = 2**20) -> DataFrame:
    """Return `doc_id` and `component_id` for every id in the two columns of `edges`.

    Each task first contracts a fixed number of edges into star graphs, like a map-side combiner.
    Only the edges between stars that share a document go through the iterative joins.
    """
    edges = materialize(edges.toDF("one", "other"), "links")
    partitioned = edges.repartition(edges.count() // edges_per_task + 1)
    stars = materialize(
        partitioned.mapInArrow(_contract, "doc_id long, node long"), "stars"
    )
    roots = stars.groupBy("doc_id").agg(F.min("node").alias("home"))
    components = connected_components(
        skew_safe_join(stars, roots, "doc_id").select("node", "home")
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    root_labels = skew_safe_join(components, min_ids, "component").withColumnRenamed(
        "node", "home"
    )
    labels = skew_safe_join(roots, root_labels, "home", "left")
    component_id = F.coalesce("smallest", "home").alias("component_id")
    return materialize(labels.select("doc_id", component_id), "components")


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [np.array([batch["one"], batch["other"]]) for batch in batches]
    if not pairs:
        return
    ids, edges = np.unique(np.hstack(pairs), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(ids))
    while np.any(edges[0] != edges[1]):
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while np.any(root != root[root]):
            root = root[root]
        edges = root[edges]
    yield pa.record_batch({"doc_id": ids, "node": ids[root]})
