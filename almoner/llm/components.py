"""Distributed connected components."""

from pyspark.sql import DataFrame

from almoner.llm.staging import stage
from almoner.operators.frames import summarize
from almoner.operators.salting import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for edges `(a, b)`, where `root` is the component's smallest node. Roots have no row.

    Each iteration attaches every node to its smallest neighbour, flattens the trees by pointer jumping
    and contracts them. The number of iterations is logarithmic. A high-degree node's edges are never
    collected in one task: they are only grouped for a minimum, which is partially aggregated before the shuffle.
    """
    edges = stage(_normalize_edges(edges))
    roots = edges.selectExpr("a AS node", "b AS root").filter("false")
    while not edges.isEmpty():
        parents = summarize(edges, ["a"], {"root": "min(b)"}).toDF("node", "root")
        roots = _compress_paths(stage(roots.union(parents)))
        contracted = with_roots(with_roots(edges, roots, "a", "a"), roots, "b", "b")
        edges = stage(_normalize_edges(contracted).distinct())
    return roots


def with_roots(
    df: DataFrame, roots: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Look up the root of each node in `node_column` and store it in `output_column`."""
    joined = join_lookup(
        df,
        roots.toDF(node_column, "_root"),
        [node_column],
        "left",
        f"hash({', '.join(df.columns)})",
    )
    other_columns = [column for column in df.columns if column != output_column]
    return joined.selectExpr(
        *other_columns, f"coalesce(_root, {node_column}) AS {output_column}"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root, halving all path lengths in each iteration."""
    while True:
        grandparents = stage(with_roots(parents, parents, "root", "further"))
        if grandparents.filter("further != root").isEmpty():
            return parents
        parents = grandparents.selectExpr("node", "further AS root")
