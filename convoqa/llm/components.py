"""Connected components by iterative graph contraction, using only skew-tolerant aggregations and joins."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from convoqa.operators.relational import skew_join
from convoqa.session import materialize, store

MAX_UNION_FIND_LINKS = 50_000


def connected_components(
    edges_df: DataFrame, max_union_find_edges: int = MAX_UNION_FIND_LINKS
) -> DataFrame:
    """Map each ``node`` in the edge list (``node``, ``other``) to the representative node of its ``component``.

    Each iteration merges every node into the minimum of itself and its neighbours. Ordering by ID
    collapses stars immediately. Alternate iterations order by hash, which shortens any chain by a
    constant factor and keeps the number of iterations logarithmic. Once at most
    ``max_union_find_edges`` edges remain, a single task resolves them with union-find.
    """
    parent_dfs, edges_df = [], materialize(edges_df)
    while not parent_dfs or edges_df.count() > max_union_find_edges:
        sort_key = (
            xxhash64("other", lit(len(parent_dfs)))
            if len(parent_dfs) % 2
            else col("other")
        )
        endpoints = explode(array("node", "other"))
        neighbours_df = (
            edges_df.select("*", endpoints.alias("end"))
            .select("end", endpoints.alias("other"))
            .toDF("node", "other")
        )
        parent_dfs.append(
            materialize(
                neighbours_df.groupBy("node").agg(
                    min_by("other", sort_key).alias("component")
                )
            )
        )
        contracted_df = map_to_components(
            map_to_components(edges_df, "node", parent_dfs[-1]), "other", parent_dfs[-1]
        ).filter("node <> other")
        canonical_df = contracted_df.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        )
        # Avoid a checkpoint: it would propagate the planner's size estimate, whose digit count triples each iteration.
        edges_df = store(canonical_df.distinct(), "links")

    components_df = materialize(
        edges_df.coalesce(1).mapInArrow(_union_find, "node long, component long")
    )
    for parent_df in reversed(parent_dfs):
        components_df = map_to_components(parent_df, "component", components_df)
    return components_df


def map_to_components(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmatched nodes unchanged."""
    joined_df = skew_join(
        df,
        components_df.selectExpr(f"node AS {node_col}", "component AS new_name"),
        node_col,
        "left",
    )
    return joined_df.withColumn(node_col, coalesce("new_name", node_col)).select(
        *df.columns
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for batch in batches:
        for edge in batch.to_pylist():
            low, high = sorted(map(find_root, edge.values()))
            parents[high] = low
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
