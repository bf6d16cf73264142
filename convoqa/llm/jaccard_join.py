"""Near-duplicate grouping using an exact self-join on the Jaccard similarity of word shingles.

Parity sketches group candidate texts into tiles (see ``build_neighbourhoods``). Each task compares
the nodes in a tile by Hamming distance, verifies the close pairs, and emits only the edges needed
to connect them.

If a multi-tile neighbourhood is still disconnected, the nodes outside its largest component are
compared with all other nodes, one tile pair at a time. A large group of near duplicates therefore
takes linear work, without missing any edge that would merge two components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from convoqa.functions.expressions import aliased_columns
from convoqa.llm import arrays
from convoqa.llm.batches import map_buckets
from convoqa.llm.components import connected_components, map_to_components
from convoqa.llm.documents import (
    IDENTITY_COLUMNS,
    wrap_documents,
    unwrap_documents,
    checkpoint_and_free_shuffles,
)
from convoqa.llm.neighbourhoods import (
    DIGEST_EXPR,
    TILE_DOCUMENTS,
    build_neighbourhoods,
    build_profiles_and_nodes,
    assign_tile,
)
from convoqa.llm.parity_sketches import (
    NEAR_DUPLICATE_CONFIG,
    ShingleSets,
    SimilarityConfig,
)
from convoqa.operators.relational import skew_join
from convoqa.session import materialize


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_CONFIG,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Shingles are compared by their
    64-bit hash. ``tile_documents`` controls task size and does not affect the result.

    Null texts and texts without words match nothing; long texts are not truncated. Duplicate rows
    get the same result, and different texts with the same id are handled separately. A row with a
    null id is matched like any other, and its ``component_id`` is null only if no member has an id.
    Empty input gives empty output. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(
        wrap_documents(docs.select("doc_id", "text")), similarity, tile_documents
    )
    return groups.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_CONFIG,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``, with all its columns.

    Ties are broken by text hash, null ids sort last, and duplicate rows are kept only once.
    """
    rows = wrap_documents(docs)
    groups = _assign_duplicate_groups(rows, similarity, tile_documents)
    duplicates = (
        groups.filter("id <> first.id OR variant <> first.variant")
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy(col("row").cast("string"))
    )
    deduplicated = rows.withColumn("delivery", row_number).filter("delivery = 1")
    # An anti-join would be pushed below the window, and would then shuffle all copies of a row to one task.
    flagged = deduplicated.join(
        duplicates.withColumn("follows", lit(True)).hint("merge"),
        IDENTITY_COLUMNS,
        "left",
    )
    return unwrap_documents(
        flagged.filter("follows IS NULL").select("row", "text"), docs.columns
    )


def _assign_duplicate_groups(
    rows: DataFrame, similarity: SimilarityConfig, tile_documents: int
) -> DataFrame:
    """Return each row's identity, ``doc_id`` and ``n_shingles``, plus its group's ``first`` identity and ``doc_id``."""
    profiles, nodes = build_profiles_and_nodes(rows, similarity)
    identity_expr = f"struct({', '.join(IDENTITY_COLUMNS)}, doc_id)"
    labels = nodes.selectExpr(
        f"{identity_expr} AS own", DIGEST_EXPR, "node AS component"
    )
    for mapping in _build_component_mappings(
        nodes.select("node", "text"), similarity, tile_documents
    ):
        labels = map_to_components(labels, "component", mapping)
    labels = materialize(labels)
    representatives = skew_join(
        labels,
        labels.groupBy("component").agg(*aliased_columns(first="min(own)")),
        "component",
    )
    groups = skew_join(
        profiles, representatives.select("digest", "first"), "digest", "left"
    )
    return groups.withColumn(
        "first",
        expr(f"IF(n_shingles > 0 AND first IS NOT NULL, first, {identity_expr})"),
    )


def _build_component_mappings(
    nodes: DataFrame, similarity: SimilarityConfig, tile_documents: int
) -> list[DataFrame]:
    """Return the mappings that, applied in order, map each node to its connected component."""
    members = checkpoint_and_free_shuffles(
        build_neighbourhoods(nodes, similarity, tile_documents)
    )
    intra_tile_mapping = materialize(
        connected_components(_links(_assign_single_tiles(members), nodes, similarity))
    )
    multi_tile_members = members.filter("tiles > 1").withColumn(
        "component", col("node")
    )
    labelled = map_to_components(multi_tile_members, "component", intra_tile_mapping)
    disconnected = materialize(_find_disconnected_neighbourhoods(labelled))
    if disconnected.isEmpty():
        return [intra_tile_mapping]
    return [
        intra_tile_mapping,
        connected_components(
            _links(_build_tile_pairs(labelled, disconnected), nodes, similarity)
        ),
    ]


def _assign_single_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its neighbourhood. The pivot goes in every tile, as it often connects them."""
    assigned = members.select("pivot", "node", assign_tile("tiles").alias("tile"))
    pivots = assigned.selectExpr("pivot", "pivot AS node", "tile").distinct()
    return assigned.union(pivots).selectExpr(
        "xxhash64(pivot, tile) AS key", "node", "node AS component"
    )


def _find_disconnected_neighbourhoods(members: DataFrame) -> DataFrame:
    """Find the neighbourhoods with more than one component.

    ``main`` is the largest component, ``settled`` is its tile count, and ``loose`` is the tile count for the rest.
    """
    return (
        members.groupBy("pivot", "component")
        .agg(*aliased_columns(load="sum(load)"))
        .groupBy("pivot")
        .agg(
            *aliased_columns(
                main="max_by(component, load)",
                parts="count(*)",
                total="sum(load)",
                largest="max(load)",
            )
        )
        .filter("parts > 1")
        .selectExpr(
            "pivot",
            "main",
            "ceil(largest) AS settled",
            "ceil(total - largest) AS loose",
        )
    )


def _build_tile_pairs(members: DataFrame, disconnected: DataFrame) -> DataFrame:
    """Return the members of each tile pair with at least one ``loose`` tile. Those tiles are numbered first."""
    tile = when(
        expr("component = main"), col("loose") + assign_tile("settled")
    ).otherwise(assign_tile("loose"))
    return (
        skew_join(members, disconnected, "pivot")
        .withColumn("tile", tile)
        .selectExpr(
            "*",
            "explode(sequence(0, loose + if(component = main, 0, settled) - 1)) AS partner",
        )
        .filter("partner <> tile")
        .selectExpr(
            "xxhash64(pivot, least(tile, partner), greatest(tile, partner)) AS key",
            "node",
            "component",
        )
    )


def _links(
    tiles: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges between components to preserve the connectivity of the verified pairs in each tile."""

    def find_edges(batch: pa.RecordBatch) -> dict:
        shingle_sets = ShingleSets(batch["text"], similarity.width)
        old_labels = batch["component"].to_numpy()
        rows_by_tile = arrays.find_equal_runs(batch["key"].to_numpy())
        new_labels = np.concatenate(
            [
                similarity.merge(shingle_sets, rows, old_labels[rows])
                for rows in rows_by_tile
            ]
        )
        return {
            "node": old_labels[old_labels != new_labels],
            "other": new_labels[old_labels != new_labels],
        }

    return map_buckets(
        skew_join(tiles, nodes, "node"), ["node"], find_edges, "node long, other long"
    )
