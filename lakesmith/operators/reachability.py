"""All-pairs reachability (transitive closure) in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakesmith.operators.joins import lookup_join
from lakesmith.scratch import materialize

_EDGE_COLUMNS = ["upstream", "downstream"]


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `upstream` node to every `downstream` node it reaches.

    Self-pairs are excluded, and `edges` may contain duplicates and cycles. Once all shortest paths
    of up to n hops are known, any longer one of up to 2n hops is an n-hop path followed by a known
    path. Each iteration therefore doubles the distance covered and extends only the frontier, and
    each pair is materialized once.
    """
    paths = new_paths = materialize(
        _min_hops_per_pair(edges.select(*_EDGE_COLUMNS, lit(1).alias("hops")))
    )
    max_hops = 1
    while not (frontier := new_paths.filter(col("hops") == max_hops)).isEmpty():
        extended_paths = lookup_join(
            frontier.select("upstream", col("downstream").alias("via")),
            paths.withColumnRenamed("upstream", "via"),
            "via",
        ).select(*_EDGE_COLUMNS, (col("hops") + max_hops).alias("hops"))
        new_paths = materialize(
            _min_hops_per_pair(extended_paths).join(paths, _EDGE_COLUMNS, "left_anti")
        )
        paths = paths.unionByName(new_paths)
        max_hops *= 2
    return paths


def _min_hops_per_pair(paths: DataFrame) -> DataFrame:
    without_self_loops = paths.filter(col("upstream") != col("downstream"))
    return without_self_loops.groupBy(*_EDGE_COLUMNS).agg(F.min("hops").alias("hops"))
