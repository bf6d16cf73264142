"""Pair-level output of the Jaccard self-join, for cases where duplicate clusters are not enough.

A cluster only shows that documents are transitively connected. Links (similar pairs) show which
texts match and how closely, which is needed to tune a threshold or to downweight a document by
its number of near duplicates.

Identical texts are deduplicated before comparison. Distinct texts are compared one tile pair at a
time within their neighbourhoods (see ``neighbourhoods``), so a large cluster of near duplicates is
spread over tasks of bounded size. The cost still grows with the number of links; if clusters are
sufficient, ``jaccard_join`` is much cheaper.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from convoqa.functions.expressions import aliased_columns
from convoqa.llm import arrays
from convoqa.llm.batches import map_buckets
from convoqa.llm.documents import wrap_documents, checkpoint_and_free_shuffles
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


class NearDuplicateLinks(NamedTuple):
    """Near-duplicate links. Two documents are linked if they share a representative or their representatives are a pair.

    ``members`` maps each row's ``doc_id`` to ``representative_id``, the smallest id with the same text.
    ``pairs`` has ``doc_id``, a larger ``other_id``, the shared shingle count ``n_common`` and the ``jaccard`` similarity.
    """

    members: DataFrame
    pairs: DataFrame


def find_near_duplicate_links(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_CONFIG,
    tile_documents: int = TILE_DOCUMENTS,
) -> NearDuplicateLinks:
    """Return each similar pair of distinct texts once, and a mapping from exact duplicates to their representative.

    ``tile_documents`` controls task size and does not affect the result.

    A document with a null text or no words represents only itself. Long texts are not truncated.
    Duplicate rows get the same representative. Different texts that share an id may produce a pair
    with that id on both sides. A null id sorts last and is the representative only if no copy has
    an id. Empty input returns empty DataFrames. Other columns are ignored.
    """
    profiles, nodes = build_profiles_and_nodes(
        wrap_documents(docs.select("doc_id", "text")), similarity
    )
    members = skew_join(
        profiles, nodes.selectExpr(DIGEST_EXPR, "doc_id AS least_id"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "if(n_shingles > 0, coalesce(least_id, doc_id), doc_id) AS representative_id",
    )
    candidate_groups = _build_candidate_groups(
        nodes.select("node", "text", "doc_id"), similarity, tile_documents
    )
    schema = "a long, b long, n_common long, jaccard double"
    pairs = map_buckets(
        candidate_groups, ["node"], partial(_compute_similar_pairs, similarity), schema
    )
    ordered_id_cols = aliased_columns(
        doc_id="least(a, b)", other_id="if(a < b OR b IS NULL, b, a)"
    )
    return NearDuplicateLinks(
        members, pairs.select(*ordered_id_cols, "n_common", "jaccard")
    )


def count_links(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_CONFIG,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``n_links``, the number of other documents it matches.

    Exact duplicates are included. Counts are pre-aggregated in each task, so pairs are never emitted as rows.

    A document with a null text or no words has no links. Long texts are not truncated. Duplicate
    rows count as one document and get the same result. Different texts that share an id (including
    null) count as separate documents. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    profiles, nodes = build_profiles_and_nodes(
        wrap_documents(docs.select("doc_id", "text")), similarity
    )
    copy_counts = profiles.groupBy("digest").agg(
        *aliased_columns(copies="count(DISTINCT id)")
    )
    nodes = checkpoint_and_free_shuffles(
        nodes.selectExpr("node", "text", DIGEST_EXPR).join(copy_counts, "digest")
    )
    candidate_groups = _build_candidate_groups(
        nodes.drop("digest"), similarity, tile_documents
    )
    match_counts = map_buckets(
        candidate_groups,
        ["node"],
        partial(_count_matches_per_node, similarity),
        "node long, partners long",
    )
    totals = nodes.drop("text").join(
        match_counts.groupBy("node").agg(*aliased_columns(partners="sum(partners)")),
        "node",
        "left",
    )
    return skew_join(profiles, totals, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles > 0, zeroifnull(copies - 1) + zeroifnull(partners), 0) AS n_links",
    )


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig, tile_documents: int
) -> DataFrame:
    """Replicate ``nodes`` so that each pair of tiles in a neighbourhood shares one grouping ``key``.

    ``earlier`` lists the pivots of the node's other neighbourhoods that are smaller than the current one.
    ``side`` is -1 for one tile and 1 for the other, or 0 when a tile is compared with itself.
    """
    members = checkpoint_and_free_shuffles(
        build_neighbourhoods(nodes.select("node", "text"), similarity, tile_documents)
    )
    pivots = members.selectExpr("pivot", "pivot AS node", "tiles").distinct()
    members = members.select(*pivots.columns).union(pivots)
    nodes_with_pivots = nodes.join(
        members.groupBy("node").agg(collect_list("pivot").alias("pivots")), "node"
    )
    group_cols = aliased_columns(
        key="xxhash64(pivot, least(tile, partner), greatest(tile, partner))",
        side="int(sign(tile - partner))",
        earlier="filter(pivots, other -> other < pivot)",
    )
    tiled_members = members.withColumn("tile", assign_tile("tiles"))
    replicated = tiled_members.selectExpr(
        "pivot", "node", "tile", "explode(sequence(0, tiles - 1)) AS partner"
    )
    return skew_join(replicated, nodes_with_pivots, "node").select(
        *nodes.columns, *group_cols
    )


def _verify_candidates(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> np.ndarray:
    """Return one array column per matching pair: both row indices, the intersection size and the sum of the set sizes.

    To avoid duplicates, a pair in several neighbourhoods is emitted only by the one with the smallest pivot.
    """
    shingle_sets = ShingleSets(batch["text"], similarity.width)
    sides = batch["side"].to_numpy()
    earlier_pivots = batch["earlier"]
    groups = arrays.find_equal_runs(batch["key"].to_numpy())
    pairs = np.concatenate(
        [similarity.close_pairs(shingle_sets, rows, sides[rows]) for rows in groups],
        axis=1,
    )
    pivot_offsets = arrays.lengths_to_offsets(earlier_pivots.value_lengths().to_numpy())
    pairs = pairs[
        :,
        arrays.intersection_sizes(
            earlier_pivots.flatten().to_numpy(), pivot_offsets, *pairs
        )
        == 0,
    ]
    n_common = arrays.intersection_sizes(
        shingle_sets.hashes, shingle_sets.offsets, *pairs
    )
    n_total = shingle_sets.sizes[pairs].sum(axis=0)
    return np.vstack([pairs, n_common, n_total])[
        :, similarity.allows(n_total - 2 * n_common, n_total)
    ]


def _compute_similar_pairs(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    left, right, n_common, n_total = _verify_candidates(similarity, batch)
    doc_ids = batch["doc_id"]
    return {
        "a": doc_ids.take(left),
        "b": doc_ids.take(right),
        "n_common": n_common,
        "jaccard": n_common / (n_total - n_common),
    }


def _count_matches_per_node(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> dict:
    pairs = _verify_candidates(similarity, batch)[:2]
    match_counts = np.zeros(len(batch), np.int64)
    np.add.at(match_counts, pairs, batch["copies"].to_numpy()[pairs[::-1]])
    return {
        "node": batch["node"].filter(match_counts > 0),
        "partners": match_counts[match_counts > 0],
    }
