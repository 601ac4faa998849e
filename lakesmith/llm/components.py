"""Distributed union-find (connected components), using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from lakesmith.llm.staging import salted_join, write_to_scratch


def union_find(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Map each `node` to the `root` of its connected component, given edges (`a`, `b`).

    The root is the component's smallest node and has no row of its own. Pass a previous result as
    `roots` to extend it incrementally. Each iteration attaches every component to its smallest
    neighbor, then contracts the edges onto the new roots. A component with edges merges at least
    once every two iterations, so the iteration count is logarithmic regardless of path length.
    """
    edges = edges.select("a", "b")
    forest = edges.toDF("node", "root").limit(0) if roots is None else roots
    edges = write_to_scratch(
        _normalize_edges(
            edges if roots is None else _contract_edges(write_to_scratch(edges), roots)
        )
    )
    num_layers = int(roots is not None)
    while num_edges := edges.count():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        parents = _compress_paths(write_to_scratch(parents, num_edges), num_edges)
        edges = write_to_scratch(
            _normalize_edges(_contract_edges(edges, parents)), num_edges
        )
        forest = forest.unionByName(parents)
        num_layers += 1
    return _compress_paths(forest, forest.count()) if num_layers > 1 else forest


def attach_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's node. Assumes `df` has few rows per `node_col` value."""
    joined = df.join(
        roots.select(col("node").alias(node_col), "root"), node_col, "left"
    )
    return joined.withColumn("root", coalesce("root", node_col))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each endpoint with its root. Materialize `edges` first, as it is read three times."""
    contracted = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        degrees = edges.groupBy(endpoint).count()
        lookup = roots.withColumnRenamed("node", endpoint)
        contracted = salted_join(
            contracted,
            lookup,
            endpoint,
            "left",
            spread_by=[other_endpoint],
            counts=degrees,
        )
        contracted = contracted.select(
            coalesce("root", endpoint).alias(endpoint), other_endpoint
        )
    return contracted


def _normalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return oriented.filter(col("a") != col("b")).distinct()


def _compress_paths(forest: DataFrame, num_nodes: int) -> DataFrame:
    """Point every node directly at its root, halving path lengths in each iteration."""
    while True:
        child_counts = forest.groupBy("root").count()
        internal_nodes = write_to_scratch(
            child_counts.join(forest.toDF("root", "above"), "root"), num_nodes
        )
        if internal_nodes.isEmpty():
            return forest
        with_grandparents = salted_join(
            forest,
            internal_nodes,
            "root",
            "left",
            spread_by=["node"],
            counts=internal_nodes,
        )
        forest = write_to_scratch(
            with_grandparents.select("node", coalesce("above", "root").alias("root")),
            num_nodes,
        )
