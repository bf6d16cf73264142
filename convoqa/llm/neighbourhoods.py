"""Candidate generation for the Jaccard self-join, with no false negatives.

1. Each document emits the densest blocks of its parity sketch. A document that shares too few of them
   with the rest of the corpus cannot have a match and is pruned. This eliminates most documents.
2. The remaining texts are deduplicated into nodes. Each node keeps the rarest blocks of its sketch, at
   least one of which a matching pair must share. The smallest node with a given block is the pivot of a
   neighbourhood, so a pair is compared in a few neighbourhoods rather than once per shared block.
3. Neighbourhoods are partitioned into tiles of bounded size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from convoqa.functions.expressions import aliased_columns
from convoqa.llm.batches import map_texts
from convoqa.llm.documents import IDENTITY_COLUMNS, checkpoint_and_free_shuffles
from convoqa.llm.parity_sketches import ShingleSets, SimilarityConfig
from convoqa.operators.relational import filter_by_keys, skew_join
from convoqa.session import materialize

TILE_DOCUMENTS = 128
DIGEST_EXPR = "unhex(sha2(text, 256)) AS digest"

_TILE_SHINGLES = 2**20
_CHUNK_SIZE = 2**20


def build_profiles_and_nodes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row profiles (identity columns, ``doc_id``, ``digest``, ``n_shingles``) and the distinct candidate texts.

    Each candidate ``text`` has a unique ``node`` id, and the smallest identity and ``doc_id`` among its duplicates.
    """
    docs = docs.selectExpr(
        *IDENTITY_COLUMNS, "bigint(row.doc_id) AS doc_id", DIGEST_EXPR, "text"
    )
    schema = "id long, variant long, doc_id long, digest binary, n_shingles long, sent long, needed long"
    profiles = materialize(
        map_texts(docs, partial(_compute_profiles, similarity), schema, _CHUNK_SIZE)
    )
    candidates = filter_by_keys(
        docs.drop("digest"),
        checkpoint_and_free_shuffles(_find_candidate_ids(docs, profiles, similarity)),
    )
    distinct_texts = candidates.groupBy("variant", "text").agg(
        *aliased_columns(id="min(id)", doc_id="min(doc_id)")
    )
    return profiles, checkpoint_and_free_shuffles(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )


def _compute_profiles(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    """Compute how many blocks each document emits (``sent``) and how many it must share with a match (``needed``)."""
    shingle_sets = ShingleSets(batch["text"], similarity.width)
    n_emitted = np.zeros(len(batch), np.int64)
    n_required = np.ones(len(batch), np.int64)
    for band in reversed(list(similarity.bands(shingle_sets))):
        n_emitted[band.rows] += band.slack + band.witnesses
        n_required[band.rows] = band.witnesses
    passthrough_columns = {
        name: batch[name] for name in batch.schema.names if name != "text"
    }
    return passthrough_columns | {
        "n_shingles": shingle_sets.sizes,
        "sent": n_emitted,
        "needed": n_required,
    }


def _find_candidate_ids(
    docs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids for which at least one document may have a match.

    Counting the unshared blocks needs only aggregations, so frequent blocks cause no join skew.
    """

    def emit_densest_blocks(batch: pa.RecordBatch) -> dict:
        keys = [np.empty(0, np.int64)]
        ids = [np.empty(0, np.int64)]
        for band in similarity.bands(ShingleSets(batch["text"], similarity.width)):
            n_emitted = band.slack + band.witnesses
            keys.append(band.keys[np.arange(band.keys.shape[1]) < n_emitted[:, None]])
            ids.append(np.repeat(batch["id"].to_numpy()[band.rows], n_emitted))
        return {"key": np.concatenate(keys), "id": np.concatenate(ids)}

    unshared_blocks = (
        map_texts(
            docs.select("id", "text"),
            emit_densest_blocks,
            "key long, id long",
            _CHUNK_SIZE,
        )
        .groupBy("key")
        .agg(*aliased_columns(holders="count(*)", id="max(id)"))
        .filter("holders = 1")
        .selectExpr("id", "-1 AS sent", "NULL AS needed")
    )
    block_counts_by_id = (
        profiles.select("id", "sent", "needed").union(unshared_blocks).groupBy("id")
    )
    return (
        block_counts_by_id.agg(expr("sum(sent) >= min(needed) AS suspect"))
        .filter("suspect")
        .select("id")
    )


def build_neighbourhoods(
    nodes: DataFrame, similarity: SimilarityConfig, tile_documents: int
) -> DataFrame:
    """Return one row per ``pivot`` and ``node`` in its neighbourhood.

    ``load`` is the fraction of a tile that the node occupies, and ``tiles`` is the neighbourhood's tile count.
    """

    def emit_all_blocks(batch: pa.RecordBatch) -> dict:
        chunks = [np.empty((4, 0), np.int64)]
        for band in similarity.bands(ShingleSets(batch["text"], similarity.width)):
            node_ids = batch["node"].to_numpy()[band.rows]
            n_skippable = band.keys.shape[1] - band.slack - 1
            fields = np.broadcast_arrays(
                band.keys, node_ids[:, None], band.number, n_skippable[:, None]
            )
            chunks.append(np.stack(fields).reshape(4, -1))
        return dict(
            zip(
                ("key", "node", "band", "spare"),
                np.concatenate(chunks, axis=1),
                strict=True,
            )
        )

    blocks = map_texts(
        nodes,
        emit_all_blocks,
        "key long, node long, band long, spare long",
        _CHUNK_SIZE,
    )
    shared_blocks = (
        blocks.groupBy("key")
        .agg(*aliased_columns(holders="count(*)", pivot="min(node)"))
        .filter("holders > 1")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node", "band").orderBy(desc("holders"), "key")
    )
    load_expr = f"least(greatest(1 / {tile_documents}, pow(2, max(band)) / {_TILE_SHINGLES}), 0.5D)"
    members = (
        skew_join(blocks, shared_blocks, "key")
        .withColumn("commonness", frequency_rank)
        .filter("commonness > spare AND node <> pivot")
        .groupBy("pivot", "node")
        .agg(*aliased_columns(load=load_expr))
    )
    members = materialize(members)
    return skew_join(
        members,
        members.groupBy("pivot").agg(*aliased_columns(tiles="ceil(sum(load))")),
        "pivot",
    )


def assign_tile(tile_count_col: str) -> Column:
    """Assign each ``node`` to a tile by hash, taking the number of tiles from the column ``tile_count_col``."""
    return pmod(xxhash64("node"), col(tile_count_col))
