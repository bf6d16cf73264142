"""DuckDB reference SQL for the ``search`` queries."""

from convoqa.queries.shared_sql import MATCHES_FILTERS, current_assessments, words

# Covers all columns of build_index except the embedding.
INDEX_METADATA = f"""
SELECT file_path, filename, agent_id, queue_type, sentiment, sentiment_confidence, topics, call_category,
    overall_qa_score, coaching_notes, requires_human_review
FROM {current_assessments()}"""


def _word_counts(relation: str, key_col: str, text_col: str) -> str:
    return f"""(SELECT {key_col}, word, count(*) AS n, sqrt(sum(n * n) OVER (PARTITION BY {key_col})) AS norm
        FROM (SELECT {key_col}, unnest({words(text_col)}) AS word FROM {relation}) GROUP BY 1, 2)"""


SEARCH_CALLS = f"""
WITH calls AS MATERIALIZED {current_assessments()}, asked AS (FROM analyst_requests WHERE kind = 'search'),
scored AS (
    SELECT request_id, file_path, round(sum(a.n * c.n) / any_value(a.norm * c.norm), 9) AS similarity
    FROM {_word_counts("asked", "request_id", "request_text")} a
    JOIN {_word_counts("calls", "file_path", "transcription")} c USING (word) GROUP BY 1, 2)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, file_path))::INT AS hit_rank,
    file_path, similarity, filename, agent_id, overall_qa_score, calls.sentiment, call_category
FROM scored JOIN asked USING (request_id) JOIN calls USING (file_path)
WHERE {MATCHES_FILTERS} QUALIFY hit_rank <= 5"""

EXACT_VECTOR_INDEX = """
WITH entries AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
compared AS (
    SELECT asked.vec_id AS query_id, held.vec_id,
        round(list_cosine_similarity(asked.vector, held.vector), 9) AS similarity
    FROM entries asked JOIN entries held ON held.vec_id <> asked.vec_id WHERE asked.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, vec_id))::INT AS hit_rank,
    vec_id, similarity
FROM compared QUALIFY hit_rank <= 10"""
