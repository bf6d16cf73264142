"""Hard negative mining for contrastive training: rows with a different label that score almost as high as a positive.

A negative that scores as high as the positive is likely a mislabelled positive, while one far below
it gives no training signal, so negatives are taken from a score range between the two. Vectors are
quantised so that every score is an exact integer. Candidates are split into shards of bounded size,
each shard is searched with a cover tree for a block of anchors, and the per-shard top-k are merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, monotonically_increasing_id

from convoqa.functions.expressions import aliased_columns
from convoqa.llm.cover_tree import SCORE_LIMIT, CoverTree, RangeQueries
from convoqa.llm.vectors import filter_finite_vectors, limit_duplicates
from convoqa.operators.relational import top_k_per_key
from convoqa.operators.tiling import as_matrix, map_tiles
from convoqa.session import store


@dataclass(frozen=True)
class MiningConfig:
    """Limits on ``positives`` per anchor and ``negatives`` per positive, and the score range for negatives.

    ``percent`` gives that range as percentages of the positive's score. A vector component ``x`` is
    quantised to ``floor(scale * x)``. ``tile`` is (candidates per tree, queries per batch) and does
    not affect the result.
    """

    positives: int = 5
    negatives: int = 3
    percent: tuple[int, int] = (50, 95)
    scale: int = 256
    tile: tuple[int, int] = (16384, 4096)

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, *self.tile) < 1
            or not 0 <= self.percent[0] <= self.percent[1] <= 100
        ):
            raise ValueError(
                "Counts must be at least 1, and the percentages must ascend from 0 to 100."
            )


DEFAULT_MINING_CONFIG = MiningConfig()


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = DEFAULT_MINING_CONFIG,
) -> DataFrame:
    """Return training triplets: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Both inputs need ``vec_id``, ``embedding`` and an integer ``label``. Candidates are ranked by descending
    inner product with the anchor, and ties go to the smaller id. Positives are the top candidates with the
    anchor's label and a different id. Each positive's negatives are the top candidates with a different
    label and a score in the configured range, inclusive. A positive that scores below zero has no negatives.

    Rows are dropped if the id, label or vector is null, a component is null or non-finite, or the
    quantised vector's norm exceeds 2 ** 31, since its scores could overflow a long. Short and empty
    vectors are zero-padded, and long ones are not truncated. Duplicate rows count once; distinct rows
    with the same id are separate anchors and candidates. Empty input gives no triplets. Other columns
    are ignored.
    """
    max_duplicates = max(config.positives + 1, config.negatives)
    candidates = store(
        limit_duplicates(
            _quantize(candidates, config.scale), ["label", "vector"], max_duplicates
        ),
        "candidates",
    )
    anchors = _quantize(anchors, config.scale).distinct()
    anchors = store(
        anchors.select(monotonically_increasing_id().alias("search"), "*"), "anchors"
    )

    positive_queries = anchors.select(
        "*", *aliased_columns(low=f"{-SCORE_LIMIT}L", high=f"{SCORE_LIMIT}L")
    )
    positives = _search_top_k(
        candidates, positive_queries, "label", "id", config.positives, config.tile
    )
    low_expr, high_expr = (
        f"cast(score AS decimal(19)) * {percent} * 0.01" for percent in config.percent
    )
    pairs = anchors.join(positives, "search").select(
        *aliased_columns(search=f"search * {config.positives} + rank - 1"),
        "label",
        "vector",
        *aliased_columns(
            low=f"bigint(ceil({low_expr}))", high=f"bigint(floor({high_expr}))"
        ),
        *aliased_columns(
            anchor_id="id", positive_id="found_id", positive_score="score"
        ),
    )
    pairs = store(pairs.filter("low <= high AND positive_score >= 0"), "pairs")

    negative_queries = pairs.select("search", "label", "vector", "low", "high")
    negatives = _search_top_k(
        candidates, negative_queries, "0", "label", config.negatives, config.tile
    )
    return pairs.join(negatives, "search").selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize(df: DataFrame, scale: int) -> DataFrame:
    quantize_expr = f"floor({scale}D * x)"
    within_norm_limit = f"aggregate(embedding, 0D, (total, x) -> total + pow({quantize_expr}, 2)) < {SCORE_LIMIT}D"
    valid_df = filter_finite_vectors(df, "label").filter(
        f"label IS NOT NULL AND {within_norm_limit}"
    )
    return valid_df.selectExpr(
        "id",
        "bigint(label) AS label",
        f"transform(embedding, x -> int({quantize_expr})) AS vector",
    )


def _search_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    join_key: str,
    tag_col: str,
    k: int,
    tile_shape: tuple[int, int],
) -> DataFrame:
    """Return each query's top ``k`` in-range candidates with the same ``join_key`` and a different ``tag_col``."""

    def search_shard(shard: pa.Table, query_batch: pa.Table) -> list:
        shard = shard.sort_by("id")
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (shard, query_batch)
        )
        tree = CoverTree(
            as_matrix(shard["vector"], dim, np.int64), shard[tag_col].to_numpy()
        )
        constraints = (
            query_batch[name].to_numpy() for name in (tag_col, "low", "high")
        )
        query_idx, row_idx, scores = tree.search(
            RangeQueries(as_matrix(query_batch["vector"], dim, np.int64), *constraints),
            k,
        )
        return [
            query_batch["search"].take(query_idx),
            shard["id"].take(row_idx),
            scores,
        ]

    shard_hits = map_tiles(
        candidates,
        queries,
        join_key,
        search_shard,
        "search long, found_id long, score long",
        tile_shape,
    )
    return top_k_per_key(shard_hits, ["search"], [desc("score"), "found_id"], k, "rank")
