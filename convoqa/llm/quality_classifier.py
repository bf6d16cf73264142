"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Each epoch, shards of the training rows run FTRL-Proximal from the same state, and their steps are
averaged. See McMahan et al., "Ad click prediction: a view from the trenches" (2013), and McDonald
et al., "Distributed training strategies for the structured perceptron" (2010).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from convoqa.llm import arrays
from convoqa.llm.batches import make_chunked_udf, iter_chunk_slices
from convoqa.llm.texts import WordBatch
from convoqa.operators.relational import size_aware_join
from convoqa.session import materialize

# Character classes for word shape features. Non-ASCII bytes are treated as lowercase.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>",
    "\"'()-",
)
_BYTE_CLASS_MASKS = np.array(
    [
        (
            1
            if byte > 127
            else sum(
                1 << bit
                for bit, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            )
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled rows are used, sampled by a hash of their id.

    ``alpha`` and ``beta`` control the per-feature learning rate, and ``l1`` and ``l2`` are the regularisation strengths.
    """

    max_examples: int = 20_000
    shard_examples: int = 2_500
    epochs: int = 6
    feature_bits: int = 18
    longest_ngram: int = 2
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss from the FTRL-Proximal state."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained model with one weight per hash bucket, so its size is independent of the corpus size."""

    weights: np.ndarray
    longest_ngram: int


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from only the full text of ``docs``, joined on ``doc_id``.

    Null, invalid, conflicting and unmatched labels are dropped, as are null ids. Documents are
    deduplicated by id, keeping the minimum text. Null text is treated as empty. With no training
    examples, the model scores every text 0.5. Other columns are ignored.
    """
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    grouped_docs = size_aware_join(
        docs.select("doc_id", "text"), sampled_labels, "doc_id"
    ).groupBy("doc_id", "label")
    examples = materialize(
        grouped_docs.agg(F.min("text").alias("text")).withColumn(
            "turn", xxhash64("doc_id", lit(1))
        )
    )
    n_shards = -(-examples.count() // config.shard_examples)

    state = np.zeros((2, 2**config.feature_bits))
    for _ in range(config.epochs if n_shards else 0):
        state = state + _average_shard_updates(examples, n_shards, state, config)
    return QualityModel(config.weights(*state), config.longest_ngram)


def _average_shard_updates(
    examples: DataFrame, n_shards: int, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    sums = (
        examples.withColumn("shard", pmod("turn", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(shard, broadcast_state.value, config),
            "feature long, z double, n double",
        )
        .groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    update = np.zeros_like(state)
    update[:, sums["feature"].to_numpy()] = sums["z"].to_numpy(), sums["n"].to_numpy()
    return update / n_shards


def _train_shard(
    shard: pa.Table, initial_state: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Run one online training pass over a shard and return the sparse state update."""
    z, n = state = initial_state.copy()
    shard = shard.sort_by("turn")
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    for chunk in iter_chunk_slices(texts):
        features, values, offsets = _extract_features(
            texts[chunk], len(z), config.longest_ngram
        )
        for label, start, end in zip(
            labels[chunk], offsets[:-1], offsets[1:], strict=True
        ):
            indices = features[start:end]
            x = values[start:end]
            prev_n = n[indices]
            weights = config.weights(z[indices], prev_n)
            gradient = (_sigmoid(weights @ x) - label) * x
            z[indices] += (
                gradient
                - (np.sqrt(prev_n + gradient**2) - np.sqrt(prev_n))
                / config.alpha
                * weights
            )
            n[indices] += gradient**2
    update = state - initial_state
    (changed,) = np.nonzero(update.any(axis=0))
    return pa.table(
        {"feature": changed, "z": update[0, changed], "n": update[1, changed]}
    )


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability, from 0 to 1, that the text is of good quality.

    Each row is scored independently on its full text, so ties, duplicate rows and nulls in other
    columns have no effect. Null text is treated as empty. Empty input gives empty output. Other
    columns are preserved, but an existing ``score`` column is overwritten.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    longest_ngram = model.longest_ngram

    def score_texts(texts: pa.Array) -> pa.Array:
        features, values, offsets = _extract_features(
            texts, len(weights.value), longest_ngram
        )
        return pa.array(
            _sigmoid(np.add.reduceat(weights.value[features] * values, offsets[:-1]))
        )

    return docs.withColumn("score", make_chunked_udf(score_texts, "double")("text"))


def _sigmoid(margin):
    return (1 + np.tanh(margin / 2)) / 2


def _extract_features(
    texts: pa.Array, n_features: int, longest_ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one sparse feature vector per text in CSR format: feature indices, values and row offsets.

    Features are hashed n-grams of words and of word shapes, each valued at the square root of its
    count divided by the word count. Feature 0 is the intercept. Feature n, up to ``longest_ngram``, is
    the rate of repeated word n-grams, which lets the model generalise about repetition to other words.
    """
    words = WordBatch(texts)
    word_counts = np.diff(words.offsets)
    length_norm = 1 / np.maximum(word_counts, 1)
    codes = words.codes()
    shapes = (
        np.bitwise_or.reduceat(
            _BYTE_CLASS_MASKS[words.bytes.data], words.starts
        ).astype(np.uint64)
        + 1
    )
    n_dense = longest_ngram + 1

    keys = [
        arrays.concat_ranges(
            np.arange(len(texts)) * n_features, np.full(len(texts), n_dense)
        )
    ]
    dense = [np.ones(len(texts))]
    for n in range(1, n_dense):
        n_grams = np.maximum(word_counts - n + 1, 0)
        starts, base = (
            arrays.concat_ranges(words.offsets[:-1], n_grams),
            arrays.parent_indices(n_grams) * n_features + n_dense,
        )
        word_hashes, shape_hashes = (
            arrays.mix64(arrays.rolling_hashes(tokens, n)[starts])
            for tokens in (codes, shapes)
        )
        keys += [
            base + ((hashes >> 32) * (n_features - n_dense) >> 32).view(np.int64)
            for hashes in (word_hashes, shape_hashes)
        ]
        dense.append(
            (
                n_grams
                - np.diff(
                    arrays.value_counts_per_list(
                        word_hashes, arrays.lengths_to_offsets(n_grams)
                    )[1]
                )
            )
            * length_norm
        )

    keys, occurrences = np.unique(np.concatenate(keys), return_counts=True)
    rows, features = np.divmod(keys, n_features)
    values = np.sqrt(occurrences * length_norm[rows])
    values[features < n_dense] = np.column_stack(dense).ravel()
    return features, values, np.searchsorted(rows, np.arange(len(texts) + 1))
