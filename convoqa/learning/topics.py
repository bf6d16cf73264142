"""Topic modelling for calls, using latent Dirichlet allocation with salience-weighted terms.

Topics are initialised by factorising the term co-occurrence matrix, which needs one pass and no
random restarts (cf. Arora et al., 2013). A few expectation-maximisation passes over all documents
then refine them. Each topic is named after the collocations of its most distinctive terms.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, posexplode_outer

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.text import words
from convoqa.learning.terms import (
    TermVocabulary,
    find_collocations,
    build_vocabulary,
    build_presence_matrix,
    sum_count_matrices,
)
from convoqa.operators.tiling import as_matrix
from convoqa.session import materialize

NUM_TOPICS = 30
NUM_PASSES = 4
PHRASES_PER_TOPIC_NAME = 3

# Each document is assigned its top two topics, plus up to three more that reach MIN_TOPIC_SHARE.
TOPICS_PER_TEXT = (2, 5)
MIN_TOPIC_SHARE = 0.05

# Dirichlet priors, as pseudo-counts for the document-topic and topic-term distributions.
_TEXT_PRIOR, _TOPIC_PRIOR = 1e-3, 1e-4
_FACTORISATION_STEPS, _INFERENCE_STEPS = 150, 25


@dataclass(frozen=True)
class TopicModel:
    """A topic model. ``chances`` is the topic-term probability matrix, indexed by ``names`` and ``terms``."""

    names: list[str]
    terms: pa.Array
    salience: np.ndarray
    chances: np.ndarray

    @classmethod
    def train(
        cls, df: DataFrame, text_col: str, model_path: str, topics: int = NUM_TOPICS
    ) -> "TopicModel":
        """Fit up to ``topics`` topics on the distinct word sequences, save the model to a new directory and reload it."""
        spark = df.sparkSession
        tokenized_df = df.selectExpr(
            f"explode(array({words(text_col)})) AS words"
        ).filter("size(words) > 0")
        docs_df = materialize(tokenized_df.distinct())
        vocabulary = build_vocabulary(docs_df)
        model = cls(
            [],
            vocabulary.words,
            vocabulary.salience,
            _factorize_cooccurrences(vocabulary, min(topics, len(vocabulary.words))),
        )
        if len(vocabulary.words):
            for _ in range(NUM_PASSES):
                counts = (
                    sum_count_matrices(
                        docs_df, model._expected_counts, model.chances.shape
                    ).round(6)
                    + _TOPIC_PRIOR
                )
                model = replace(model, chances=_normalize_rows(counts))
            model = model._named(counts, find_collocations(docs_df, vocabulary))

        term_probs = pa.array(model.chances.T.tolist(), pa.list_(pa.float64()))
        tables = {
            "terms": pa.table(
                {"term": model.terms, "salience": model.salience, "chances": term_probs}
            ),
            "topics": pa.table(
                {
                    "number": np.arange(len(model.names)),
                    "topic": pa.array(model.names, pa.string()),
                }
            ),
        }
        for name, table in tables.items():
            spark.createDataFrame(table).coalesce(1).write.parquet(
                f"{model_path}/{name}"
            )
        return cls.load(spark, model_path)

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "TopicModel":
        names = [
            row.topic
            for row in sorted(spark.read.parquet(f"{model_path}/topics").collect())
        ]
        terms = spark.read.parquet(f"{model_path}/terms").toArrow().sort_by("term")
        topic_term_probs = as_matrix(terms["chances"], len(names)).T
        return cls(
            names,
            terms["term"].combine_chunks(),
            terms["salience"].to_numpy(),
            topic_term_probs,
        )

    def assign(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode ``df`` into one row per assigned ``topic``, adding ``topic_rank``, ``weight`` and ``is_intent``.

        Text with no words gets the single topic ``Unknown`` and a null weight.
        """
        ranked_df = df.select(
            "*",
            posexplode_outer(self.ranking()(expr(words(text_col)))).alias(
                "place", "found"
            ),
        )
        topic_cols = aliased_columns(
            topic_rank="coalesce(place, 0) + 1",
            topic="coalesce(found.topic, 'Unknown')",
            weight="found.weight",
            is_intent="coalesce(place, 0) = 0",
        )
        return ranked_df.select(*df.columns, *topic_cols)

    def ranking(self):
        """Return a UDF that maps a document's words to its top topics and their weights, in descending order."""

        def rank_topics(docs: pa.Array) -> pa.Array:
            batch_shares = (
                self._mixtures(self._weighted(docs.slice(start, 1024)))
                for start in range(0, len(docs), 1024)
            )
            shares = np.maximum(np.vstack(list(batch_shares)).round(9), 1e-9)
            top_indices = np.argsort(-shares, axis=1, kind="stable")[
                :, : TOPICS_PER_TEXT[1]
            ]
            shares = np.take_along_axis(shares, top_indices, axis=1)
            keep_mask = (shares >= MIN_TOPIC_SHARE) | (
                np.arange(top_indices.shape[1]) < TOPICS_PER_TEXT[0]
            )
            keep_mask &= docs.value_lengths().to_numpy()[:, None] > 0
            fields = [
                pa.array(self.names, pa.string()).take(top_indices[keep_mask]),
                shares[keep_mask],
            ]
            offsets = np.append(0, keep_mask.sum(axis=1).cumsum())
            return pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, ["topic", "weight"])
            )

        return arrow_udf(rank_topics, "array<struct<topic: string, weight: double>>")

    def _weighted(self, docs: pa.Array) -> np.ndarray:
        return build_presence_matrix(docs, self.terms) * self.salience

    def _mixtures(self, weights: np.ndarray) -> np.ndarray:
        """Infer the topic distribution of each document."""
        shares = np.ones((len(weights), len(self.chances)))
        for _ in range(_INFERENCE_STEPS):
            shares = _normalize_rows(
                shares * ((weights / (shares @ self.chances)) @ self.chances.T)
                + _TEXT_PRIOR
            )
        return shares

    def _expected_counts(self, docs: pa.Array) -> np.ndarray:
        weights = self._weighted(docs)
        shares = self._mixtures(weights)
        return self.chances * (shares.T @ (weights / (shares @ self.chances)))

    def _named(
        self, counts: np.ndarray, phrase_by_term: dict[str, str]
    ) -> "TopicModel":
        """Name each topic after its top phrases, merging topics that get the same name."""
        counts_by_name, terms = {}, self.terms.to_pylist()
        for topic_counts, relevance in zip(
            counts, counts**2 / counts.sum(axis=0), strict=True
        ):
            phrases = []
            for term_idx in np.argsort(-relevance, kind="stable")[
                : np.count_nonzero(relevance > relevance.max() / 20)
            ]:
                phrase = phrase_by_term[terms[term_idx]]
                if len(phrases) < PHRASES_PER_TOPIC_NAME and set(
                    phrase.split()
                ).isdisjoint(" ".join(phrases).split()):
                    phrases.append(phrase)
            counts_by_name[", ".join(phrases)] = (
                counts_by_name.get(", ".join(phrases), 0) + topic_counts
            )
        return replace(
            self,
            names=list(counts_by_name),
            chances=_normalize_rows(np.array(list(counts_by_name.values()))),
        )


def summarize_topics(assignments_df: DataFrame) -> DataFrame:
    """Count the ``files`` per topic in the output of ``TopicModel.assign``, and those with that topic as their intent."""
    return assignments_df.groupBy("topic").agg(
        *aliased_columns(files="count(*)", files_with_intent="count_if(is_intent)")
    )


def _factorize_cooccurrences(vocabulary: TermVocabulary, topics: int) -> np.ndarray:
    """Compute initial topics by non-negative factorisation of the above-chance co-occurrence matrix.

    Each topic is seeded with the co-occurrences of an anchor term: the one with the largest residual
    after projecting out earlier anchors. Multiplicative updates then fit them jointly (Lee and Seung, 2001).
    """
    cooccurrences = vocabulary.excess * np.outer(
        vocabulary.salience, vocabulary.salience
    )
    loadings = np.zeros((len(cooccurrences), topics))
    residual = cooccurrences / np.sqrt(np.outer(vocabulary.texts, vocabulary.texts))
    for topic in range(topics):
        anchor = (residual**2).sum(axis=1).round(12).argmax()
        direction = residual[anchor] / max(np.linalg.norm(residual[anchor]), 1e-12)
        residual = residual - np.outer(residual @ direction, direction)
        loadings[:, topic] = (
            cooccurrences[anchor] + cooccurrences[anchor].mean() + 1e-12
        )
    for _ in range(_FACTORISATION_STEPS):
        loadings = (
            loadings * ((cooccurrences / (loadings @ loadings.T)) @ loadings) + 1e-12
        )
        loadings /= np.sqrt(loadings.sum(axis=0))
    return _normalize_rows(loadings.T + 1e-9)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
