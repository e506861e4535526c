"""Connected components of members that share links, for any path length and any number of members per link.

The large-star and small-star steps follow Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Between rounds, each task contracts the components within its own bounded partition of
the edges, which eliminates most of the iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.operators.groups import with_group_totals
from heedwise.operators.joins import prepare_lookup
from heedwise.workspace import checkpoint, spill

EDGES_PER_TASK = 500_000


def group_linked_members(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group members that are transitively connected by shared links.

    ``pairs`` has a ``member`` and a nullable ``link``. The result has one row per ``member``,
    with its group's smallest member as ``leader`` and the group's counts of ``members``, distinct
    ``links`` and input ``rows``.
    """
    pair_counts = checkpoint(
        pairs.groupBy("member", "link").agg(F.count("*").alias("rows"))
    )

    # Connect each member of a link to the link's smallest member to avoid generating all pairs.
    linked = with_group_totals(
        pair_counts.dropna(), ["link"], "member", parent=(F.min, "member")
    )
    edge_counts = checkpoint(
        linked.groupBy("member", "parent").agg(F.count("*").alias("links"))
    )
    edges = edge_counts.filter("member != parent").selectExpr(
        "member AS child", "parent"
    )
    components = find_connected_components(edges, edges_per_task).withColumnRenamed(
        "child", "member"
    )

    # Attribute each link to its smallest member so that it is counted once.
    members = checkpoint(
        pair_counts.selectExpr("member", "rows", "0L AS links")
        .unionByName(edge_counts.filter("member = parent"), allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("member")
        .agg(
            F.coalesce(F.min("parent"), "member").alias("leader"),
            F.sum("links").alias("own_links"),
            F.sum("rows").alias("own_rows"),
        )
    )
    totals = {
        "members": (F.sum, F.lit(1)),
        "links": (F.sum, "own_links"),
        "rows": (F.sum, "own_rows"),
    }
    return with_group_totals(members, ["leader"], "member", **totals).select(
        "member", "leader", *totals
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root node (``child``) to the root of its component, the smallest node (``parent``).

    A child with a single edge is a leaf and inherits its parent's root. Leaves are pruned, so each recursive
    call processes only the unresolved subgraph, until the remaining edges fit in one partition.
    """
    edges = edges.select("child", "parent")
    num_partitions = math.ceil(edges.count() / edges_per_task)
    if num_partitions <= 1:
        return spill(_contract_within_partitions(edges.repartition(1)))

    # Range partitioning co-locates neighbouring edges.
    stars = spill(
        _contract_within_partitions(
            edges.repartitionByRange(num_partitions, "parent", "child")
        )
    )
    endpoints = stars.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (child, parent)"
    )
    degrees = endpoints.groupBy("child").agg(
        F.count("*").alias("edges"), F.min("parent").alias("parent")
    )
    unresolved_nodes = spill(
        degrees.filter("edges > 1 AND parent IS NOT NULL").select("child")
    )
    if unresolved_nodes.isEmpty():
        return stars

    unresolved_nodes = prepare_lookup(unresolved_nodes)
    subgraph = checkpoint(stars.join(unresolved_nodes, "child", "left_semi"))
    resolved = find_connected_components(
        checkpoint(_small_star(checkpoint(_large_star(subgraph)))), edges_per_task
    )
    leaves = (
        stars.join(unresolved_nodes, "child", "left_anti")
        .join(prepare_lookup(resolved.toDF("parent", "root")), "parent", "left")
        .selectExpr("child", "coalesce(root, parent) AS parent")
    )
    return spill(resolved.union(leaves))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, child, parent, parent, child) AS (node, other)"
    )
    neighbours = with_group_totals(
        symmetric_edges, ["node"], "other", least=(F.min, "other")
    )
    return (
        neighbours.filter("other > node")
        .selectExpr("other AS child", "least(node, least) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(edges, ["child"], "parent", least=(F.min, "parent"))
    return neighbours.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    ).distinct()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with one star graph per local component, using union-find."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        nodes = pc.unique(
            pa.chunked_array(table["child"].chunks + table["parent"].chunks)
        ).sort()
        child, parent = (
            pc.index_in(column, nodes).to_numpy() for column in table.columns
        )
        root = np.arange(len(nodes))
        while (root[child] != root[parent]).any():
            endpoint_roots = root[child], root[parent]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root != root[root]).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(root[non_roots])], schema=table.schema
        )

    return edges.mapInArrow(contract_partition, edges.schema)
