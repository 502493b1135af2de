"""Connected components of an edge list, computed using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.rows import join_lookup
from wearwatch.runtime.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its connected component.

    ``pairs_df`` has two columns of node ids. In each iteration a node takes its smallest neighbour as its parent and
    is relinked to its grandparent, while every other edge is relinked to the parents of its endpoints. Path lengths
    halve, the edge count never grows, and each component converges to a star. Every iteration is materialized to
    truncate lineage.
    """
    endpoints_df = pairs_df.toDF("left", "right").filter("left != right")
    edges_df = materialize(
        endpoints_df.selectExpr(
            "greatest(left, right) AS node", "least(left, right) AS root"
        ).distinct()
    )
    while True:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        joined_df = join_lookup(
            join_lookup(edges_df, parents_df, "node"),
            parents_df.toDF("root", "above"),
            "root",
            "left",
        )
        relinked_df = joined_df.selectExpr(
            "if(root = parent, node, greatest(parent, coalesce(above, root))) AS node",
            "least(parent, coalesce(above, root)) AS root",
            "root != parent OR above IS NOT NULL AS changed",
        )
        edges_df = materialize(
            relinked_df.filter("node != root")
            .groupBy("node", "root")
            .agg(F.max("changed").alias("changed"))
        )
        if edges_df.filter("changed").isEmpty():
            return edges_df.drop("changed")
