"""Index assessed calls and search them by text similarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, isnotnull, when

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.text import word_counts, words
from convoqa.models.embedding import Embedder
from convoqa.operators.nearest_vectors import SIMILARITY_PLACES, nearest_vectors
from convoqa.operators.questions import (
    FILTER_EXPRESSIONS,
    request_filters_struct,
    explode_filter_combinations,
)
from convoqa.operators.relational import (
    size_aware_join,
    first_per_key,
    filter_by_keys,
    skew_join,
    top_k_per_key,
)
from convoqa.operators.vector_index import RECALL, VectorIndex
from convoqa.session import materialize, repartition_for_compute
from convoqa.sources.tables import GOLD, SEARCH_INDEX

# Denormalized into each index entry so that search results don't need a join to the gold table.
INDEX_METADATA_COLUMNS = (
    "filename",
    "agent_id",
    "queue_type",
    "sentiment",
    "sentiment_confidence",
    "topics",
    "call_category",
    "overall_qa_score",
    "coaching_notes",
    "requires_human_review",
)

_EVIDENCE_COLUMNS = (
    "filename",
    "agent_id",
    "overall_qa_score",
    "sentiment",
    "call_category",
)
_ROW_VALUES = ", ".join(
    "unix_micros(evaluated_at)" if name == "evaluated_at" else name
    for name in GOLD.columns
)
_ROW_HASH = f"sha2(to_json(struct({_ROW_VALUES})), 256)"
_NEEDS_EMBEDDING = "sync_action IN ('insert', 'reembed')"

# Sentinel stored in place of an entry's hashes when embedding fails, so that the next sync retries it.
UNEMBEDDED = "unembedded"


def latest_assessments(gold: DataFrame) -> DataFrame:
    """Return the latest assessment for each file, breaking ties by taking the row that sorts first."""
    latest_df = first_per_key(
        gold.selectExpr(*GOLD.columns), ["file_path"], ["-unix_micros(evaluated_at)"]
    )
    return repartition_for_compute(latest_df, "file_path")


def _with_fingerprints(gold: DataFrame) -> DataFrame:
    """Return the latest assessments with text and full-row hashes for change detection."""
    hash_columns = aliased_columns(
        text_hash="sha2(transcription, 256)", row_hash=_ROW_HASH
    )
    return latest_assessments(gold).select(
        "file_path",
        *INDEX_METADATA_COLUMNS,
        "transcription",
        "evaluated_at",
        *hash_columns,
    )


def build_index_entries(gold: DataFrame, embedder: Embedder) -> DataFrame:
    """Build one index entry per assessed file."""
    return _embed_entries(_with_fingerprints(gold), embedder)


def _embed_entries(df: DataFrame, embedder: Embedder) -> DataFrame:
    df = embedder(df, "transcription")
    if "embedding_error" in df.columns:
        failure_sentinel = when(isnotnull("embedding_error"), UNEMBEDDED)
        df = df.withColumns(
            {
                name: coalesce(failure_sentinel, name)
                for name in ("text_hash", "row_hash")
            }
        )
    return df.selectExpr(*SEARCH_INDEX.columns)


def files_to_revisit(index: DataFrame, gold: DataFrame) -> DataFrame:
    """Return each ``file_path`` whose index entry may be missing, stale or orphaned. Only hashes are shuffled."""
    hashes_df = gold.selectExpr(
        "file_path", "unix_micros(evaluated_at) AS micros", f"{_ROW_HASH} AS hash"
    )
    latest_hash_bounds = aliased_columns(
        lowest="min(struct(-micros, hash)).hash",
        highest="max(struct(micros, hash)).hash",
    )
    joined_df = (
        hashes_df.groupBy("file_path")
        .agg(*latest_hash_bounds)
        .join(index, "file_path", "full")
    )
    return joined_df.filter(
        "(lowest = row_hash AND highest = row_hash) IS NOT TRUE"
    ).select("file_path")


def files_assessed_anew(index: DataFrame, gold: DataFrame) -> DataFrame:
    """Like ``files_to_revisit``, for an append-only table whose old rows may be purged. Reads no text.

    Files with multiple assessments are always returned, since timestamps alone cannot break a tie.
    """
    assessed_df = gold.groupBy("file_path").agg(
        *aliased_columns(assessments="count(*)", latest="max(evaluated_at)")
    )
    indexed_df = index.selectExpr(
        "file_path", "evaluated_at", f"row_hash != '{UNEMBEDDED}' AS indexed"
    )
    joined_df = assessed_df.join(indexed_df, "file_path", "full")
    return joined_df.filter(
        "(indexed AND assessments = 1 AND latest <=> evaluated_at) IS NOT TRUE"
    ).select("file_path")


def detect_index_changes(index: DataFrame, gold: DataFrame) -> DataFrame:
    """Return each file in ``index`` or ``gold`` with the ``sync_action`` needed to bring its entry up to date.

    Each row holds the stored embedding if it is still valid, and otherwise the text to embed.
    """
    stored_df = index.selectExpr(
        "file_path", "embedding", "text_hash AS stored_text", "row_hash AS stored_row"
    )
    action_expr = """CASE WHEN stored_row IS NULL THEN 'insert' WHEN row_hash IS NULL THEN 'delete'
        WHEN NOT stored_text <=> text_hash THEN 'reembed' WHEN stored_row != row_hash THEN 'update'
        ELSE 'unchanged' END"""
    changes_df = (
        _with_fingerprints(gold)
        .join(stored_df, "file_path", "full")
        .selectExpr("*", f"{action_expr} AS sync_action")
    )
    return changes_df.selectExpr(
        "* EXCEPT (transcription, embedding, stored_text, stored_row)",
        f"IF({_NEEDS_EMBEDDING}, transcription, NULL) AS transcription",
        f"IF({_NEEDS_EMBEDDING}, NULL, embedding) AS embedding",
    )


def apply_index_changes(changes: DataFrame, embedder: Embedder) -> DataFrame:
    """Build the updated index from the output of ``detect_index_changes``, embedding only new and changed texts."""
    embedded_df = _embed_entries(
        changes.filter(_NEEDS_EMBEDDING).drop("embedding"), embedder
    )
    reused_df = changes.filter("sync_action IN ('update', 'unchanged')")
    return embedded_df.unionByName(reused_df.selectExpr(*SEARCH_INDEX.columns))


def build_ivf_index(
    index: DataFrame,
    index_dir: str,
    embedder: Embedder,
    requests: DataFrame | None,
    k: int = 5,
) -> VectorIndex:
    """Write the embeddings to an inverted file (IVF) index and measure its recall on sample ``requests``.

    Without ``requests``, recall is measured on the calls themselves, which are less representative of short queries.
    """
    dimensions = index.selectExpr("coalesce(max(size(embedding)), 1)").first()[0]
    sample_queries_df = (
        None if requests is None else _embed_requests(requests, embedder)
    )
    return VectorIndex.build(
        _select_versioned_vectors(index), index_dir, dimensions, k, sample_queries_df
    )


def sync_ivf_index(ivf_index: VectorIndex, index: DataFrame) -> VectorIndex:
    """Sync an ``ivf_index`` from ``build_ivf_index`` with ``index``, detecting changes from hashes alone."""
    joined_df = ivf_index.entries.select("file_path", "version").join(
        index, "file_path", "full"
    )
    changed_df = materialize(
        joined_df.filter("NOT version <=> row_hash").select("file_path", "version")
    )
    upserts_df = materialize(
        _select_versioned_vectors(
            filter_by_keys(index, changed_df.select("file_path"))
        ).dropna(subset="embedding")
    )
    stale_keys_df = changed_df.dropna().select("file_path")
    return (
        ivf_index
        if upserts_df.isEmpty() and stale_keys_df.isEmpty()
        else ivf_index.update(upserts_df, stale_keys_df)
    )


def search_index(
    index: DataFrame,
    requests: DataFrame,
    embedder: Embedder,
    k: int = 5,
    ivf_index: VectorIndex | None = None,
    recall: float = RECALL,
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each request's embedding among the entries that match its filters.

    By default the search is exact and scans every embedding. With an ``ivf_index`` from ``build_ivf_index``,
    it scans only enough to reach the target ``recall``; a recall of 1 guarantees exact results.
    """
    queries_df = _embed_requests(requests, embedder)
    filter_columns = list(FILTER_EXPRESSIONS)
    if ivf_index is None:
        hits_df = nearest_vectors(
            _select_search_columns(index, "file_path"), queries_df, k, filter_columns
        )
    elif recall >= 1:
        hits_df = materialize(
            ivf_index.search_exactly(queries_df, k, filter_columns).hits
        )
    else:
        hits_df = materialize(
            ivf_index.search(queries_df, k, recall, filter_columns).hits
        )
    return _with_evidence(hits_df, filter_by_keys(index, hits_df.select("file_path")))


def _embed_requests(requests: DataFrame, embedder: Embedder) -> DataFrame:
    return _select_search_columns(embedder(requests, "request_text"), "request_id")


def _select_versioned_vectors(index: DataFrame) -> DataFrame:
    return _select_search_columns(index, "file_path", version="row_hash")


def _select_search_columns(
    df: DataFrame, id_column: str, **extra_exprs: str
) -> DataFrame:
    return df.select(
        id_column, "embedding", *aliased_columns(**FILTER_EXPRESSIONS, **extra_exprs)
    )


def search_calls(gold: DataFrame, requests: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` calls that match each request's filters, ranked by cosine similarity of word counts."""
    hits_df = materialize(rank_matches(latest_assessments(gold), requests, k))
    return _with_evidence(
        hits_df, latest_assessments(filter_by_keys(gold, hits_df.select("file_path")))
    )


def rank_matches(calls: DataFrame, requests: DataFrame, k: int) -> DataFrame:
    """Compute the ranks and similarities for ``search_calls``.

    A request joins to a call once per distinct shared word, and only if the call matches its filters.
    As long as the requests can be broadcast, each task ranks its calls locally and emits only its top hits.
    """
    requests_df = requests.selectExpr(
        "request_id", "request_text", f"{request_filters_struct()} AS filters"
    )
    query_terms_df = _with_word_counts(requests_df, "request_text").selectExpr(
        "request_id", "filters", "norm", "inline(counts)"
    )
    query_terms_df = query_terms_df.withColumnsRenamed(
        {"norm": "request_norm", "uses": "request_uses"}
    )
    candidates_df = explode_filter_combinations(
        _with_word_counts(
            calls.select("file_path", "transcription", *FILTER_EXPRESSIONS),
            "transcription",
        )
    )
    matched_df = size_aware_join(
        candidates_df, requests_df.select("filters").distinct(), "filters"
    )
    cosine_expr = (
        f"round(sum(uses * request_uses) / (norm * request_norm), {SIMILARITY_PLACES})"
    )
    scored_df = (
        size_aware_join(
            matched_df.selectExpr("file_path", "filters", "norm", "inline(counts)"),
            query_terms_df,
            ["filters", "word"],
        )
        .groupBy("request_id", "request_norm", "file_path", "norm")
        .agg(*aliased_columns(similarity=cosine_expr))
    )
    top_hits_df = top_k_per_key(
        scored_df, ["request_id"], [desc("similarity"), "file_path"], k, "hit_rank"
    )
    return top_hits_df.select("request_id", "hit_rank", "file_path", "similarity")


def _with_word_counts(df: DataFrame, text_column: str) -> DataFrame:
    """Replace ``text_column`` with its word ``counts`` and their L2 ``norm``."""
    counts_df = df.selectExpr(
        f"* EXCEPT ({text_column})",
        f"explode(array({word_counts(words(text_column))})) AS counts",
    )
    return counts_df.selectExpr(
        "*",
        "sqrt(aggregate(counts.uses, 0L, (total, uses) -> total + uses * uses)) AS norm",
    )


def _with_evidence(hits: DataFrame, calls: DataFrame) -> DataFrame:
    return skew_join(hits, calls, "file_path").selectExpr(
        *hits.columns, *_EVIDENCE_COLUMNS
    )
