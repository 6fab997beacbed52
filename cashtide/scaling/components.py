"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and a path graph converges in a number of steps roughly logarithmic in its length.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cashtide.scaling.joins import join_lookup
from cashtide.scaling.scratch import staged

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def find_connected_components(
    input_edges_df: DataFrame, join_fn: Join = join_lookup
) -> DataFrame:
    """Return ``(node, root)`` for undirected edges ``(a, b)``, where ``root`` is the component's minimum node.

    Roots, including isolated nodes, are omitted. ``join_fn`` must handle hot keys on its left side.
    """
    edges_df = staged(
        input_edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = staged(_small_star(staged(_large_star(edges_df, join_fn)), join_fn))
    return edges_df.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges_df: DataFrame, join_fn: Join) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_fn(edges_df, _min_neighbours(edges_df, "low"), ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges_df: DataFrame, join_fn: Join) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum node among them."""
    joined_df = join_fn(edges_df, _min_neighbours(edges_df, "high"), ["high"], "inner")
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has no other neighbours."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("any(has_lesser) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
