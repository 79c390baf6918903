"""Connected components of an edge list, computed by iterative graph contraction."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.llm.corpus import stored
from rallyframe.llm.hashing import combine_hashes, mix_hash
from rallyframe.operators.joins import lookup_join


def connected_components(edges: DataFrame, edges_per_task: int = 2**20) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, the id of a member node.

    Edges are partitioned round-robin, regardless of their endpoints. Each task finds the
    components of its own edges, and every node is assigned the root (``leader``) with the lowest
    random priority across all tasks. The edges between roots form a graph that is smaller by a
    constant factor, so the number of iterations is logarithmic, even for a path graph.
    """
    root_mappings = []
    for iteration in count():
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        local_roots = edges.repartition(num_partitions).mapInArrow(
            partial(_find_local_roots, iteration),
            "node bigint, leader bigint, priority bigint",
        )
        if num_partitions == 1:
            components = stored(local_roots.selectExpr("node", "leader AS component"))
            break
        roots = stored(
            local_roots.groupBy("node").agg(
                F.min_by("leader", "priority").alias("leader")
            )
        )
        root_mappings.append(roots)
        for _ in ("a", "b"):
            relabelled = lookup_join(edges.toDF("node", "other"), roots, ["node"])
            edges = relabelled.select("other", "leader")
        root_edges = edges.selectExpr(
            "least(other, leader) AS a", "greatest(other, leader) AS b"
        )
        edges = stored(root_edges.filter("a != b").distinct())
    for roots in reversed(root_mappings):
        joined = lookup_join(
            roots, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = stored(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components


def _find_local_roots(
    seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    endpoints = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batch_list).columns]
    )
    # The hash is bijective, so an index into the unique priorities also identifies a node.
    hashes = combine_hashes(mix_hash(endpoints.view(np.uint64)), seed).view(np.int64)
    priorities, first_indices, (a, b) = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints.take(first_indices)
    parents = np.arange(len(priorities))
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    columns = {"node": nodes, "leader": nodes[parents], "priority": priorities[parents]}
    yield pa.record_batch(columns)
