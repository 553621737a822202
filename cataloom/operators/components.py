"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours.
This removes a constant fraction of the nodes, so even long chains converge in O(log n) iterations.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cataloom.functions.sql import aliased_columns
from cataloom.operators.skew import skew_join
from cataloom.session import register_pickle_by_value
from cataloom.workspace import materialize

# Number of Arrow batches a task holds in memory at once (one million edges at the default batch size).
_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` id to each ``node``, given an edge list of 64-bit ids ``a`` and ``b``."""
    register_pickle_by_value()
    mappings = []
    for iteration in count():
        hashed_edges = edges.selectExpr(
            "a",
            "b",
            f"xxhash64({iteration}, a) AS a_hash",
            f"xxhash64({iteration}, b) AS b_hash",
        )
        # A node belongs to at most one star per batch, which bounds the size of ``centres``.
        stars = (
            hashed_edges.mapInArrow(_contract_to_stars, "node bigint, centre bigint")
            .groupBy("node")
            .agg(
                *aliased_columns(
                    centres="collect_set(centre)",
                    component=f"min_by(centre, xxhash64({iteration}, centre))",
                )
            )
        )
        stars = materialize(stars, "stars")
        mappings.append(stars.drop("centres"))
        n_remaining_edges = stars.selectExpr("sum(size(centres) - 1)").first()[0]
        if not n_remaining_edges:
            break
        star_edges = stars.selectExpr(
            "component AS a", "explode(centres) AS node"
        ).distinct()
        edges = (
            skew_join(star_edges, mappings[-1], "node")
            .selectExpr("a", "component AS b")
            .filter("a <> b")
            .distinct()
        )
        # Coalesce to keep partitions large: the more edges a task sees, the more it can contract locally.
        edges = edges.coalesce(n_remaining_edges // _EDGES_PER_TASK + 1)

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = skew_join(mapping, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each local component of a task's edges into a star centred on the node with the smallest hash.

    This preserves connectivity and is the graph equivalent of a map-side partial aggregation.
    """
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        a, b, a_hash, b_hash = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        # The hash of a single 64-bit value is collision-free, so it also uniquely identifies the node.
        _, first_indices, endpoints = np.unique(
            np.r_[a_hash, b_hash], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][first_indices]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        yield pa.record_batch({"node": nodes, "centre": nodes[parent]})
