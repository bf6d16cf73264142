"""Semantic similarity based on word embeddings trained on the call transcripts.

Words that occur in similar contexts have similar meanings. Each word is represented by its positive
pointwise mutual information (PPMI) with the most frequent context words, projected onto the top
singular vectors of those context words' own PPMI matrix (Levy and Goldberg, 2014). A text's
embedding is the sum of its words' unit vectors. All counting is done in Spark; only the square
matrix of context words is factorised on the driver.
"""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.text import words
from convoqa.operators.relational import top_k
from convoqa.operators.tiling import as_matrix
from convoqa.session import materialize, store

CONTEXT_WINDOW = 10
NUM_CONTEXT_WORDS = 1024

# Must match the hash width, because an out-of-vocabulary word's vector is built from its hash bits.
DIMENSIONS = 64

# Uses about 50 MB per Python worker.
MAX_LOADED_WORDS = 200_000

_ROW_BATCH_SIZE = 512


class WordVectors:
    """Saved embeddings of the ``max_words`` most frequent words. Out-of-vocabulary words are similar only to themselves."""

    def __init__(
        self, spark: SparkSession, model_path: str, max_words: int = MAX_LOADED_WORDS
    ):
        top_words_df = (
            spark.read.parquet(model_path)
            .dropna()
            .orderBy(desc("uses"), "word")
            .limit(max_words)
        )
        vector_table = (
            top_words_df.selectExpr("xxhash64(word) AS term", "vector")
            .toArrow()
            .sort_by("term")
        )
        vectors = as_matrix(vector_table["vector"], DIMENSIONS, np.float32)
        broadcast_model = spark.sparkContext.broadcast(
            (vector_table["term"].to_numpy(), vectors)
        )

        def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            similarities = np.zeros(len(left))
            for start in range(0, len(left), _ROW_BATCH_SIZE):
                chunk = slice(start, start + _ROW_BATCH_SIZE)
                similarities[chunk] = np.vecdot(
                    *(
                        _embed_texts(texts[chunk], *broadcast_model.value)
                        for texts in (left, right)
                    )
                )
            return pa.array(similarities.clip(0, 1).round(12))

        self._function = f"word_vector_cosine_{uuid.uuid4().hex}"
        spark.udf.register(self._function, arrow_udf(cosine_similarity, "double"))

    @classmethod
    def train(cls, df: DataFrame, text_col: str, model_path: str) -> "WordVectors":
        """Train on the distinct word sequences in ``text_col``, save all vectors to a new directory and reload them."""
        docs_df = materialize(
            df.select(text_col)
            .distinct()
            .selectExpr(f"{words(text_col)} AS said")
            .distinct()
        )
        word_counts_df = (
            docs_df.selectExpr("explode(said) AS other").groupBy("other").count()
        )
        contexts_df = top_k(
            word_counts_df, [desc("count"), "other"], NUM_CONTEXT_WORDS
        ).selectExpr("other", "place - 1 AS context")
        contexts_df = broadcast(materialize(contexts_df))

        left_context_expr = f"slice(said, greatest(at - {CONTEXT_WINDOW}, 0) + 1, least(at, {CONTEXT_WINDOW}))"
        pairs_df = docs_df.selectExpr(
            "said", "posexplode(said) AS (at, word)"
        ).selectExpr(
            "word",
            f"explode({left_context_expr} || slice(said, at + 2, {CONTEXT_WINDOW})) AS other",
        )
        pair_counts_df = (
            pairs_df.join(contexts_df, "other").groupBy("word", "context").count()
        )
        context_aggs = aliased_columns(
            uses="sum(count)", company="collect_list(struct(context, count))"
        )
        word_contexts_df = store(
            pair_counts_df.groupBy("word").agg(*context_aggs), "company"
        )

        context_matrix = _build_cooccurrence_matrix(
            word_contexts_df.join(contexts_df, expr("word = other"))
            .toArrow()
            .sort_by("context")["company"]
        )
        context_probs = np.maximum(context_matrix.sum(axis=0), 1) / max(
            context_matrix.sum(), 1
        )
        weighted_ppmi = _positive_pmi(context_matrix, context_probs) * np.sqrt(
            context_matrix.sum(axis=1, keepdims=True)
        )
        singular_vectors = (
            np.linalg.eigh(weighted_ppmi.T @ weighted_ppmi)
            .eigenvectors[:, -DIMENSIONS:]
            .copy()
        )

        @arrow_udf("array<float>")
        def project(context_counts: pa.Array) -> pa.Array:
            vectors = _l2_normalize(
                _positive_pmi(_build_cooccurrence_matrix(context_counts), context_probs)
                @ singular_vectors
            ).astype(np.float32)
            return pa.array(
                [vector if vector.any() else None for vector in vectors],
                pa.list_(pa.float32()),
            )

        word_contexts_df.select(
            "word", "uses", project("company").alias("vector")
        ).write.parquet(model_path)
        return cls(df.sparkSession, model_path)

    def similarity(self, left: str, right: str) -> str:
        """Return a SQL expression for cosine similarity in [0, 1]: 1 for the same words, 0 if either text has none."""
        hash_exprs = (
            f"transform({words(text)}, word -> xxhash64(word))"
            for text in (left, right)
        )
        return f"{self._function}({', '.join(hash_exprs)})"


def _build_cooccurrence_matrix(
    context_counts: pa.Array | pa.ChunkedArray,
) -> np.ndarray:
    matrix = np.zeros((len(context_counts), NUM_CONTEXT_WORDS))
    entries = pc.list_flatten(context_counts)
    context_idx, counts = (
        pc.struct_field(entries, name).to_numpy() for name in ("context", "count")
    )
    matrix[
        np.repeat(
            np.arange(len(context_counts)),
            pc.list_value_length(context_counts).to_numpy(),
        ),
        context_idx,
    ] = counts
    return matrix


def _positive_pmi(counts: np.ndarray, context_probs: np.ndarray) -> np.ndarray:
    return np.log(
        np.maximum(counts / counts.sum(axis=1, keepdims=True) / context_probs, 1)
    )


def _embed_texts(
    texts: pa.Array, vocab_hashes: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    word_hashes = texts.flatten().to_numpy()
    lengths = texts.value_lengths().to_numpy()
    word_vectors = (
        (np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, DIMENSIONS) - 0.5)
        * 2
        / DIMENSIONS**0.5
    )
    vocab_idx = np.searchsorted(vocab_hashes, word_hashes)
    in_vocab = vocab_idx < np.searchsorted(vocab_hashes, word_hashes, "right")
    word_vectors[in_vocab] = vectors[vocab_idx[in_vocab]]
    sums = np.zeros((len(texts), DIMENSIONS))
    sums[lengths > 0] = np.add.reduceat(
        word_vectors, (lengths.cumsum() - lengths)[lengths > 0]
    )
    return _l2_normalize(sums)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-9)
