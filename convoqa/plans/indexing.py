"""Build, sync and query the persisted search index over assessed recordings.

The search index is a table with one embedding per file. Once ``build_vector_index`` has built an IVF
index over it, searches scan only a subset of cells, and every sync also updates the IVF index.
"""

import logging
from collections import Counter

from pyspark.sql import DataFrame

from convoqa.models.embedding import Embedder, hashed_embedding
from convoqa.operators import search
from convoqa.operators.relational import filter_by_keys
from convoqa.operators.vector_index import RECALL, VectorIndex
from convoqa.session import materialize
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import SEARCH_CELLS, SEARCH_INDEX, RECALL_QUERIES

log = logging.getLogger(__name__)


def build_index(
    namespace: Namespace, gold: DataFrame, embed: Embedder = hashed_embedding
) -> DataFrame:
    """Build the search index if it does not exist, and return it."""
    if namespace.find(SEARCH_INDEX) is None:
        failed_count_expr = f"count_if(row_hash = '{search.UNEMBEDDED}')"
        counts = namespace.overwrite(
            SEARCH_INDEX,
            search.build_index_entries(gold, embed),
            entries="count(*)",
            failed=failed_count_expr,
        )
        log.info(
            "Indexed %(entries)d recordings; %(failed)d are left for the next sync to embed.",
            counts,
        )
    return namespace.read(SEARCH_INDEX)


def sync_index(
    namespace: Namespace,
    gold: DataFrame,
    embed: Embedder = hashed_embedding,
    find_edits: bool = True,
) -> DataFrame:
    """Sync the search index with ``gold``, building it if needed, and return each file's ``sync_action``.

    Only month partitions with a changed entry are rewritten. Detecting in-place edits requires
    hashing every row. If ``find_edits`` is false, a file with the same ``evaluated_at`` is treated
    as unchanged, so text is needed only for the remaining files.
    """
    index = namespace.find(SEARCH_INDEX)
    if index is None:
        return build_index(namespace, gold, embed).selectExpr(
            "file_path", "'insert' AS sync_action"
        )
    find_candidates = (
        search.files_to_revisit if find_edits else search.files_assessed_anew
    )
    candidates = materialize(find_candidates(index, gold))
    changes = materialize(
        search.detect_index_changes(
            filter_by_keys(index, candidates), filter_by_keys(gold, candidates)
        )
    )
    action_counts = Counter(
        dict(
            changes.filter("sync_action != 'unchanged'")
            .groupBy("sync_action")
            .count()
            .collect()
        )
    )
    previous_size = index.count()
    if action_counts:
        upserts = materialize(
            search.apply_index_changes(
                changes.filter("sync_action != 'unchanged'"), embed
            )
        )
        stale_keys = changes.filter(
            "sync_action NOT IN ('insert', 'unchanged')"
        ).select("file_path")
        if action_counts.keys() == {"insert"}:
            namespace.append(SEARCH_INDEX, upserts)
        else:
            affected = filter_by_keys(index, stale_keys).unionByName(upserts)
            namespace.amend(
                SEARCH_INDEX,
                affected,
                lambda existing: filter_by_keys(
                    existing, stale_keys, "left_anti"
                ).unionByName(upserts),
            )
    log.info(
        "The index went from %d to %d entries.",
        previous_size,
        previous_size + action_counts["insert"] - action_counts["delete"],
    )
    sync_vector_index(namespace, embed)
    skipped = filter_by_keys(namespace.read(SEARCH_INDEX), candidates, "left_anti")
    unchanged = skipped.selectExpr("file_path", "'unchanged' AS sync_action")
    return unchanged.unionByName(changes.select("file_path", "sync_action"))


def build_vector_index(
    namespace: Namespace,
    sample_requests: DataFrame | None,
    embed: Embedder = hashed_embedding,
) -> VectorIndex:
    """Rebuild the IVF index from the stored embeddings, saving ``sample_requests`` to measure later builds' recall."""
    if sample_requests is not None:
        namespace.overwrite(
            RECALL_QUERIES, sample_requests.select(*RECALL_QUERIES.columns)
        )
    index = namespace.read(SEARCH_INDEX)
    recall_queries = namespace.find(RECALL_QUERIES)
    return namespace.save(
        SEARCH_CELLS,
        lambda folder: search.build_ivf_index(index, folder, embed, recall_queries),
    )


def load_vector_index(namespace: Namespace) -> VectorIndex | None:
    folder = namespace.saved(SEARCH_CELLS)
    return VectorIndex.open(namespace.spark, folder) if folder else None


def sync_vector_index(namespace: Namespace, embed: Embedder = hashed_embedding) -> None:
    """Sync the IVF index, if it exists, with the search index, and rebuild it once it has drifted too far.

    Their current contents are compared, so this also recovers from a sync that failed between the two writes.
    """
    vector_index = load_vector_index(namespace)
    if (
        vector_index
        and search.sync_ivf_index(vector_index, namespace.read(SEARCH_INDEX)).is_worn
    ):
        log.info("The index has changed so much that its cells are fitted again.")
        build_vector_index(namespace, None, embed)


def search_stored_index(
    namespace: Namespace,
    requests: DataFrame,
    embed: Embedder = hashed_embedding,
    k: int = 5,
    recall: float = RECALL,
) -> DataFrame:
    """Return the ``k`` nearest recordings that match each request's filters, using the IVF index if it exists."""
    return search.search_index(
        namespace.read_if_any(SEARCH_INDEX),
        requests,
        embed,
        k,
        load_vector_index(namespace),
        recall,
    )
