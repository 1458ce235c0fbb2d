"""Distributed connected components for graphs of any size.

Two steps alternate until every node points directly to the smallest node in its component, following Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). Each task contracts its partition's edges into stars, then a
join repoints every edge to its parent's parent (pointer jumping). Each intermediate result is materialized, so losing
an executor recomputes at most one step.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentlens.llm.steps import stored
from rentlens.operators.batches import to_numpy, partition_to_table
from rentlens.operators.frames import aggregate, derive_columns, project, totals
from rentlens.storage import materialize_as_parquet

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``root`` (smallest node in the component) of every ``node`` that is not itself a root.

    ``edges`` has two bigint columns, ``node`` and ``other``. Edges are partitioned by their larger endpoint, so a large
    component's root never sends all its edges to one task; adaptive query execution (AQE) handles that skew in the join.
    """
    oriented = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    ).filter("node != root")
    pointers = materialize_as_parquet(oriented)
    num_edges, converged = pointers.count(), False
    while num_edges and not converged:
        num_tasks = math.ceil(num_edges / links_per_task)
        partitioned = pointers.select("node", "root").repartition(num_tasks, "node")
        stars = stored(
            partitioned.mapInArrow(_contract_partition, "node bigint, root bigint"),
            num_tasks,
        )
        # Materialize first: AQE splits a skewed root only if neither side of the join ends in an aggregation.
        parents = stored(
            aggregate(
                stars, ["node"], onward="min(root)", is_torn="min(root) != max(root)"
            ),
            num_tasks,
        )
        joined = stars.join(
            project(parents, root="node", onward="onward"), "root", "left"
        )
        pointers = stored(
            derive_columns(joined, root="coalesce(onward, root)"), num_tasks
        )
        stats = totals(pointers, size="count(*)", moves="count(onward)")
        num_edges = stats["size"]
        converged = not stats["moves"] and parents.filter("is_torn").isEmpty()
    return pointers.select("node", "root").distinct()


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``first_label``, the smallest label in each node's component. ``nodes`` needs ``node`` and ``label``."""
    with_root = derive_columns(
        nodes.join(connected_components(edges), "node", "left"),
        root="coalesce(root, node)",
    )
    with_root = materialize_as_parquet(with_root)
    min_labels = materialize_as_parquet(
        aggregate(with_root, ["root"], first_label="min(label)")
    )
    return with_root.join(min_labels, "root").drop("root")


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars: at most one edge per node, pointing to the smallest node reachable from it."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parents != np.arange(len(nodes))
    return nodes[is_child], nodes[parents[is_child]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in partition_to_table(batches):
        yield pa.record_batch(
            list(contract_edges(to_numpy(edges["node"]), to_numpy(edges["root"]))),
            ["node", "root"],
        )
