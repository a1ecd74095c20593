"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Edges always point from a node to a smaller one. Each iteration roughly halves path lengths and
never increases the edge count. The neighbours of a high-degree node are only aggregated, never
collected into an adjacency list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise, release_materialised

MIN_NODES_TO_PRUNE = 1_000_000


def link_to_min_member(
    df: DataFrame, keys: Sequence[str], member_col: str, output_col: str
) -> DataFrame:
    """Link each group's members to its smallest member, excluding self-loops.

    This star gives the same connectivity as all pairwise edges, with only one row per member.
    """
    min_members = df.groupBy(*keys).agg(F.min(member_col).alias(output_col))
    return lookup(df, min_members, keys, "inner").filter(
        col(member_col) != col(output_col)
    )


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    min_nodes_to_prune: int = MIN_NODES_TO_PRUNE,
) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by its smallest node.

    Most components converge in one or two iterations. In large graphs these are pruned from the
    working set, so that the extra iterations needed for long paths do not shuffle them.
    """
    active_edges = materialise(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            *alias_columns(
                node=greatest(src_col, dst_col), parent=least(src_col, dst_col)
            )
        )
        .distinct()
    )
    converged = []
    while True:
        nodes = _summarise_nodes(active_edges)
        node_count, unconverged_count = nodes.agg(
            count("*"), count_if("is_restless")
        ).first()
        if unconverged_count == 0:
            break
        to_release = [active_edges]
        if node_count >= max(min_nodes_to_prune, 4 * unconverged_count):
            unconverged_parents = materialise(
                _find_unconverged_parents(active_edges, nodes)
            )
            converged.append(
                materialise(
                    lookup(active_edges, unconverged_parents, "parent", "left_anti")
                )
            )
            active_edges = lookup(
                active_edges, unconverged_parents, "parent", "left_semi"
            )
            to_release.append(unconverged_parents)
        active_edges = materialise(_small_star(_large_star(active_edges)))
        for df in to_release:
            release_materialised(df)

    stars = union_by_name([active_edges, *converged])
    leaves = stars.select("node", col("parent").alias("component"))
    return union_by_name(
        [
            leaves,
            stars.select(*alias_columns(node="parent", component="parent")).distinct(),
        ]
    )


def _summarise_nodes(edges: DataFrame) -> DataFrame:
    """Flag each node as unconverged if it has a parent and another edge, which a star never allows."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    is_unconverged = (F.sum("is_child") > 0) & (count("*") > 1)
    return endpoints.groupBy("node").agg(is_unconverged.alias("is_restless"))


def _find_unconverged_parents(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return nodes that are not yet star roots because they or one of their children are unconverged."""
    unconverged_edges = lookup(
        edges, nodes.filter("is_restless").select("node"), "node", "left_semi"
    )
    return unconverged_edges.select(
        explode(array("parent", "node")).alias("parent")
    ).distinct()


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: point each edge at its parent's smallest parent."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, grandparents, "parent").select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: link each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = lookup(edges, _find_min_parents(edges), "node", "inner")
    return joined.select(*alias_columns(node=child, parent="smallest")).distinct()
