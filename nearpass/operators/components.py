"""Connected components by hooking and pointer jumping.

See Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from nearpass.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration roughly halves the longest path, until convergence.
    All join inputs are materialized, so Spark can split partitions skewed by high-degree nodes.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(col(src) != col(dst))
    edges = materialize(
        edges.select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
    )
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        # Redirect each node's parent edge to its grandparent, and hook its other neighbours there too.
        edges = materialize(
            edges.join(parents, "node")
            .join(parents.toDF("parent", "grandparent"), "parent", "left")
            .selectExpr(
                "if(root = parent, node, root) AS node",
                "coalesce(grandparent, parent) AS root",
                "root != parent OR grandparent IS NOT NULL AS moved",
            )
            .distinct()
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
