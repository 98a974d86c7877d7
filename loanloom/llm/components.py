"""Connected components using union-find within tasks and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from loanloom.llm.documents import DOC_ID
from loanloom.llm.tasks import coalesce_batches, split_batch, map_batches
from loanloom.storage.tables import materialize

COMPONENT = "component_id"

_EDGE_BATCH_SIZE = 2**20


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots. A component's root is its smallest node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root_mask = parent != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[parent[non_root_mask]]


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Rewrite edges to point from a ``node`` to a smaller ``parent``, preserving components."""

    def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _EDGE_BATCH_SIZE):
            nodes, parents = union_find(
                *(column.to_numpy() for column in batch.columns)
            )
            yield from split_batch(pa.record_batch({"node": nodes, "parent": parents}))

    id_cols = edges.columns
    directed = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    # Rebalancing co-locates each parent's edges but splits skewed partitions.
    rebalanced = directed.hint("rebalance", "parent")
    return materialize(map_batches(rebalanced, merge_edges, "node long, parent long"))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and children."""
    parent_nodes = edges.select(col("parent").alias("node"), lit(None).alias("parent"))
    node_stats = edges.union(parent_nodes).groupBy("node")
    node_stats = node_stats.agg(
        F.min("parent").alias("least"), count("*").alias("n_links")
    )
    return materialize(
        node_stats.filter("least IS NOT NULL AND n_links > 1").drop("n_links")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized ``doc_id`` to ``component_id`` mapping for a two-column edge list.

    A component is identified by its smallest id, which is omitted from the rows. Each iteration
    halves the tree depth, and no step needs a whole component or a node's neighbours in one task.
    """
    while True:
        edges = _merge_within_partitions(edges)
        unconverged = _find_unconverged_nodes(edges)
        if unconverged.isEmpty():
            return edges.toDF(DOC_ID, COMPONENT)
        edges = (
            edges.join(unconverged, "node", "left")
            .join(unconverged.toDF("parent", "grandparent"), "parent", "left")
            .selectExpr(
                "if(parent > least, least, node) AS one",
                "coalesce(grandparent, parent) AS other",
            )
        )


def with_components(
    df: DataFrame, components: DataFrame, output_col: str = COMPONENT
) -> DataFrame:
    """Add each row's component id, defaulting to ``doc_id`` for documents with no edges."""
    joined = df.join(components.toDF(DOC_ID, output_col), DOC_ID, "left")
    return joined.withColumn(output_col, coalesce(output_col, DOC_ID))
