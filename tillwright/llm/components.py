"""Connected components by iterative local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from tillwright.llm.tables import with_join_hint, store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``component``, identified by one of its member nodes.

    Each iteration labels every node with its lowest-hash neighbour, including itself, and merges nodes that share a
    label. Even a long path shrinks by a constant factor per iteration. Neighbours are only aggregated, never collected
    into a list, so there is no limit on node degree.
    """
    edges = store(input_edges.select("a", "b"))
    mappings = []
    while not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        priority = xxhash64(lit(len(mappings)), "neighbour")
        mappings.append(
            store(
                adjacency.groupBy("node").agg(
                    min_by("neighbour", priority).alias("component")
                )
            )
        )
        edges = store(_contract_edges(edges, mappings[-1]))
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = store(relabel(mapping, "component", components))
    return components


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct edges between the materialised ``components``, dropping self-loops."""
    relabelled_df = relabel(relabel(edges, "a", components), "b", components)
    return (
        relabelled_df.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their labels in the materialised ``components``. Unmatched nodes are unchanged."""
    joined_df = df.join(
        with_join_hint(components.toDF(column, "new_label")), column, "left"
    )
    return joined_df.withColumn(column, coalesce("new_label", column)).select(
        *df.columns
    )
