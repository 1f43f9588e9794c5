"""Graph algorithms implemented as iterative joins.

Each iteration doubles the distance covered, so a chain of n nodes takes about log n iterations.
Each is checkpointed to shared storage, which truncates the lineage and survives executor loss.
Joins on potentially high-degree nodes use ``lookup_join`` to handle skew.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch


def _jump_pointers(edges: DataFrame, parent_edges: DataFrame) -> DataFrame:
    """Repoint each (node, parent) edge to the grandparent, dropping nodes that have none."""
    next_edges = parent_edges.selectExpr("node AS parent", "parent AS beyond")
    return lookup_join(edges, next_edges, "parent").selectExpr(
        "node", "beyond AS parent"
    )


def find_cycle_nodes(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the nodes that lie on a cycle, given one materialised (node, parent) edge per node.

    Each iteration drops the nodes with no incoming edge or no grandparent. Once an iteration drops
    none, the edges form a permutation of the remaining nodes, so all of them lie on cycles.
    """
    edge_count = None
    while True:
        parents = edges.selectExpr("parent AS node").distinct()
        edges = scratch.keep(
            _jump_pointers(edges.join(parents, "node", "left_semi"), edges)
        )
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count in (0, previous_count):
            return edges.select("node")


def with_root_paths(forest: DataFrame, separator: str, scratch: Scratch) -> DataFrame:
    """Add ``root``, ``depth`` and ``path`` to a materialised, acyclic (node, parent, label) table.

    Each row holds the partial path from its node up to, but excluding, the ancestor ``beyond``.
    Each iteration prepends that ancestor's partial path. Completed paths aren't written again.
    """
    paths = forest.selectExpr(
        "*", "parent AS beyond", "node AS root", "0 AS depth", "label AS path"
    ).drop("label")
    completed = []
    while True:
        completed.append(paths.where(F.isnull("beyond")))
        pending = paths.where(F.isnotnull("beyond"))
        if pending.isEmpty():
            return union_all(completed).drop("beyond")
        ancestor_paths = union_all([*completed, pending]).select(
            F.struct("beyond", "root", "depth", "path").alias("above"),
            F.col("node").alias("beyond"),
        )
        path_updates = {
            "beyond": F.col("above.beyond"),
            "root": F.col("above.root"),
            "depth": F.col("above.depth") + 1 + F.col("depth"),
            "path": F.concat("above.path", F.lit(separator), "path"),
        }
        joined = lookup_join(pending, ancestor_paths, "beyond")
        paths = scratch.keep(joined.withColumns(path_updates).drop("above"))


def sum_subtrees(
    values: DataFrame,
    edges: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Sum ``measures`` over each node and all its descendants, per group.

    ``values`` must have one row per node and group, and ``edges`` must be acyclic. After k
    iterations, a node's sum covers descendants fewer than 2 ** k levels down. The transitive
    closure is never built.
    """
    columns = [*group_cols, *measures]
    sums = values.select("node", *columns)
    while not edges.isEmpty():
        propagated = sums.join(edges, "node").select(
            F.col("parent").alias("node"), *columns
        )
        next_sums = (
            sums.unionByName(propagated)
            .groupBy("node", *group_cols)
            .agg(*[F.sum(name).alias(name) for name in measures])
        )
        sums, edges = run_concurrently(
            scratch.spark,
            partial(scratch.keep, next_sums),
            partial(scratch.keep, _jump_pointers(edges, edges)),
        )
    return sums


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, component) for undirected (high, low) edges.

    Each component is identified by its lowest node, which is omitted from the output. This
    alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count.
    """
    edges = scratch.keep(edges.where("high > low").distinct())
    while not _is_forest_of_stars(edges):
        edges = scratch.keep(_large_star(edges))
        edges = scratch.keep(_small_star(edges))
    return edges.selectExpr("high AS node", "low AS component")


def merge_components(
    components: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Update a ``connected_components`` result with new edges between its components."""
    merged = connected_components(edges, scratch)
    joined = lookup_join(
        components, merged.toDF("component", "lower"), "component", "left"
    )
    return joined.selectExpr("node", "coalesce(lower, component) AS component").union(
        merged
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if that is lower."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    ends = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    nodes = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.where("is_high = 1 AND edges > 1").isEmpty()
