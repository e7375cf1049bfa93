"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftframe.operators.joins import join_many_to_one
from siftframe.runtime.workspace import MaterializedTable, materialize_with_metrics


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node except the root, which is the smallest node in its component.

    ``links`` is an edge list with two integer columns. The edge count never grows, and a long chain converges in about
    log n steps. Each step is materialized, so losing an executor recomputes at most one step. To handle skew,
    high-degree nodes are aggregated before the shuffle and salted in the join.
    """
    current = _materialize_edges(links)
    unchanged_steps = 0
    steps = [_large_star, _small_star]
    while current.n_rows and unchanged_steps < len(steps):
        previous = current
        current = _materialize_edges(steps[0](current.table))
        # A step can only merge edges or lower their endpoint ids, so equal metrics mean the graph is unchanged.
        is_unchanged = (current.n_rows, current.figures) == (
            previous.n_rows,
            previous.figures,
        )
        unchanged_steps = unchanged_steps + 1 if is_unchanged else 0
        steps.reverse()
    return current.table


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_many_to_one(
        links, _min_neighbours(links).toDF("root", "smallest"), ["root"], "left"
    )
    return joined_df.selectExpr("node", "coalesce(smallest, root)")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them, replacing the original edges."""
    joined_df = join_many_to_one(links, _min_neighbours(links), ["node"])
    return joined_df.selectExpr("IF(root = smallest, node, root)", "smallest")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _materialize_edges(links: DataFrame) -> MaterializedTable:
    oriented_df = (
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    return materialize_with_metrics(
        oriented_df.distinct(),
        sum_of_ends="CAST(sum(CAST(node AS DECIMAL(28, 0)) + root) AS STRING)",
    )
