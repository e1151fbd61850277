"""Distributed connected components for graphs too large for a single machine.

Nodes are partitioned into buckets. In each iteration, a bucket receives all edges incident to its nodes, computes local
components, and replaces the edges it owns with edges toward the smallest known node of each component. Edge ownership
alternates between the buckets of the larger and smaller endpoints, as in the small-star and large-star steps of Kiveris
et al. (2014). Within a component, only one node per bucket points outside that bucket, so even the root of a giant
component receives at most one edge from each other bucket.
"""

from functools import partial
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    pmod,
    when,
)

from phrasemill.llm.arrays import factorize
from phrasemill.llm.tasks import bucket_count, map_groups
from phrasemill.operators.skew import find_hot_keys
from phrasemill.storage.scratch import ScratchTables

EDGES_PER_BUCKET = 500_000

_EDGE_SCHEMA = "node bigint, parent bigint, component bigint, settled boolean"


def connected_components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest reachable node (the root).

    ``links`` must be a materialized edge list with two non-null bigint columns. Duplicate edges and self-loops are
    allowed. The result is valid only for the lifetime of ``scratch``.
    """
    links = links.toDF("node", "parent")
    # Bucket by node id modulo a prime, which is consistent between Spark and NumPy and avoids skew from strided ids.
    buckets = _next_prime(
        bucket_count(links.sparkSession, 2 * links.count(), EDGES_PER_BUCKET)
    )
    # The first pass routes each edge once, by an endpoint that is not a hot key. This leaves each hot key with one edge
    # per bucket.
    hot_keys = broadcast(find_hot_keys("node", links))
    partition_key = when(col("hot_key").isNull(), col("node")).otherwise(col("parent"))
    bucketed_edges = links.join(hot_keys, col("node") == col("hot_key"), "left")
    bucketed_edges = bucketed_edges.select(
        "node", "parent", pmod(partition_key, buckets).alias("bucket")
    )
    forest = map_groups(
        bucketed_edges,
        "bucket",
        partial(_merge_bucket, buckets=buckets, owner=None),
        _EDGE_SCHEMA,
    )
    # Deduplicate, because in a dense component every bucket emits the same edges to the root.
    forest = forest.select("node", "parent").distinct()
    endpoint_buckets = array_distinct(
        array(pmod("node", buckets), pmod("parent", buckets))
    )
    for iteration in count():
        bucketed_edges = forest.select(
            "node", "parent", explode(endpoint_buckets).alias("bucket")
        )
        merge_fn = partial(_merge_bucket, buckets=buckets, owner=iteration % 2)
        prev_forest = forest
        forest = scratch.materialize(
            map_groups(bucketed_edges, "bucket", merge_fn, _EDGE_SCHEMA)
        )
        scratch.discard(prev_forest)
        if forest.filter(~col("settled")).count() == 0:
            return forest.select("node", "component")


def _merge_bucket(links: pa.Table, buckets: int, owner: int | None) -> pa.Table:
    """Run one merge iteration on a bucket.

    ``owner`` selects the edges the bucket owns: those whose smaller (0) or larger (1) endpoint is in it, or all (None).
    """
    nodes, indices = np.unique(
        np.stack([links["node"].to_numpy(), links["parent"].to_numpy()]),
        return_inverse=True,
    )
    edges = np.sort(indices.reshape(2, -1), axis=0)
    edges = edges[:, edges[0] != edges[1]]
    edges = edges[:, factorize(edges[0] * len(nodes) + edges[1])[1]]
    bucket_ids = nodes % buckets
    root = _find_component_roots(len(nodes), *edges)

    child, parent = _build_two_level_edges(
        np.arange(len(nodes)), root, bucket_ids, buckets
    )
    converged = owner is not None and np.array_equal(
        edges[:, np.argsort(edges[1])], [parent, child]
    )
    if owner is not None:
        owned = edges[:, bucket_ids[edges[owner]] == links["bucket"][0].as_py()]
        child, parent = (
            owned[::-1]
            if converged
            else _build_two_level_edges(
                np.union1d(owned, root), root, bucket_ids, buckets
            )
        )
        if not converged and len(child) == 0:
            # The bucket owns no edges in this iteration but must still report that it hasn't converged. Emit a
            # self-loop, which the next iteration ignores.
            child = parent = root[:1]
    return pa.table(
        {
            "node": nodes[child],
            "parent": nodes[parent],
            "component": nodes[root[child]],
            "settled": np.full(len(child), converged),
        }
    )


def _build_two_level_edges(
    members: np.ndarray, root: np.ndarray, bucket_ids: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each member to the smallest member in the same component and bucket, and link those to the component root.

    ``members`` must be sorted in ascending order.
    """
    group_ids, first_indices = factorize(root[members] * buckets + bucket_ids[members])
    parent = members[first_indices][group_ids]
    parent[first_indices] = root[members[first_indices]]
    return members[parent != members], parent[parent != members]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    root = np.arange(num_nodes)
    while not np.array_equal(src_root := root[src], dst_root := root[dst]):
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _next_prime(start: int) -> int:
    return next(
        number
        for number in count(start)
        if all(number % factor for factor in range(2, isqrt(number) + 1))
    )
