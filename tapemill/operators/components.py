"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and the number of edges never increases.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.operators.skew import prepare_for_aqe_skew_join
from tapemill.sources.scratch import materialize, staged


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` rows mapping each non-root node to the smallest node in its component.

    ``edges`` are ``(node, parent)`` pairs with the smaller endpoint as parent. They are scanned several times,
    so they should be materialised. Each iteration is staged in shared storage and deleted after the next.
    """
    with ExitStack() as staging_stack:
        while not _is_star_forest(edges):
            with staging_stack.pop_all():
                edges = staging_stack.enter_context(
                    staged(_small_star(_large_star(edges)), "component-pass")
                )
        return materialize(edges.distinct(), "components")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single parent and every parent is a root."""
    with_self_loops = edges.unionByName(
        edges.select(F.col("parent").alias("node"), "parent")
    )
    return (
        with_self_loops.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each edge's larger endpoint to the smallest neighbour of its parent."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    reparented_node = F.when(
        F.col("parent") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("parent"))
    joined = edges.join(_min_parent_per_node(edges), "node")
    return joined.select(
        reparented_node.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return prepare_for_aqe_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    )
