"""Sequence packing for training examples, modelled as vector bin packing under several limits.

Each piece has a demand vector: its token count, one segment and its loss token count. A sequence is
filled greedily with the fitting piece whose demand has the largest dot product with the remaining
capacity, both normalised by the limits. This balances compute and loss weight across sequences. See
Panigrahy et al., "Heuristics for vector bin packing" (2011).
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from convoqa.functions.expressions import aliased_columns
from convoqa.llm import arrays
from convoqa.llm.batches import iter_chunk_slices
from convoqa.llm.tokenizing import (
    END_OF_DOCUMENT_ID,
    TOKENIZE_BATCH_SIZE,
    Encoder,
    broadcast_encoder,
)
from convoqa.operators.relational import skew_join

POOL_PIECES = 2048

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_SEQUENCE_ID_STRIDE = 2**32


class SequenceLimits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["_Piece", "_Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        loss = max(length - (self.length - self.loss_tokens), 0)
        tail = (
            self.start + length,
            self.length - length,
            self.loss_tokens - loss,
            self.doc_tokens,
            self.ids[length:],
        )
        return self._replace(
            length=length, loss_tokens=loss, ids=self.ids[:length]
        ), _Piece(self.doc_id, *tail)


DEFAULT_LIMITS = SequenceLimits()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = DEFAULT_LIMITS,
    prompt: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
    pool_pieces: int = POOL_PIECES,
    as_bytes: bool = False,
    max_padding: int | None = None,
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences, returning one row per piece with its ``token_ids``.

    An example is the text followed by ``end_id``; both count towards the loss. For instruction data,
    the column named by ``prompt`` is prepended and masked from the loss. An example is split if it
    exceeds a limit on its own or, when ``max_padding`` is set, to fill a sequence that would
    otherwise need more padding than that.

    A piece covers ``length`` tokens from position ``start`` of an example with ``doc_tokens`` tokens,
    and its last ``loss_tokens`` tokens count towards the loss. It is placed at ``offset`` in sequence
    ``sequence_id``. Sequence ids are unique but not consecutive. With ``as_bytes``, ``token_ids`` is
    a binary column of little-endian 32-bit integers that can be copied straight into a training batch.

    Each partition is packed independently from a pool of ``pool_pieces`` candidates, so there is no
    shuffle. Rows are sorted within partitions first to keep task retries deterministic.

    Null texts and prompts are treated as empty, and long ones are never truncated. Duplicate rows
    and rows with null ids are all packed. Ties go to the first piece in the pool. Empty input gives
    empty output. Other columns are ignored.
    """
    if min(*limits, pool_pieces) < 1:
        raise ValueError("Every limit must be at least 1.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(batches, get_encoder(), limits, end_id)
        first_sequence_id = TaskContext.get().partitionId() * _SEQUENCE_ID_STRIDE
        sequences = enumerate(
            _pack_sequences(pieces, limits, pool_pieces, max_padding), first_sequence_id
        )
        while chunk := list(islice(sequences, 256)):
            yield _to_record_batch(chunk, as_bytes)

    prompt_col = col(prompt) if prompt else lit("")
    examples = docs.select(
        col("doc_id").cast("long"), "text", prompt_col.alias("prompt")
    )
    token_ids_field = "token_ids binary" if as_bytes else "token_ids array<int>"
    schema = ", ".join(
        [*(f"{name} long" for name in _NUMERIC_COLUMNS), token_ids_field]
    )
    return examples.sortWithinPartitions("doc_id", "text", "prompt").mapInArrow(
        pack_partition, schema
    )


def build_instruction_examples(conversations: DataFrame) -> DataFrame:
    """Return each assistant turn as ``text``, with the turn it answers as ``prompt`` and ``conv_id`` as ``doc_id``.

    Duplicate rows are dropped. If several non-assistant turns have the preceding turn number, the
    minimum text becomes the prompt. If none does, or the id or turn number is null, the prompt is null.
    Conversations are never collected into a single row or task. Empty input gives empty output.
    Other columns are ignored.
    """
    answers = (
        conversations.filter("role = 'assistant'")
        .select("conv_id", "turn", "text")
        .distinct()
    )
    preceding = conversations.filter("role IS DISTINCT FROM 'assistant'").groupBy(
        "conv_id", *aliased_columns(turn="turn + 1L")
    )
    prompts = preceding.agg(*aliased_columns(prompt="min(text)"))
    answers = answers.withColumn("turn", col("turn").cast("long"))
    return skew_join(answers, prompts, ["conv_id", "turn"], "left").selectExpr(
        "conv_id AS doc_id", "prompt", "text"
    )


def assemble_sequences(
    pieces: DataFrame, length: int = DEFAULT_LIMITS.tokens, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one training row per ``sequence_id``.

    ``token_ids`` must be an array column. ``input_ids``, ``loss_mask`` and ``position_ids`` are
    padded to ``length`` but never truncated. Positions restart at 0 for each piece, which marks the
    attention boundaries. Prompts and padding are masked from the loss. ``doc_ids`` and
    ``piece_lengths`` list the pieces in order, including null ids. Row size is bounded by the
    packing limits. Empty input gives empty output.
    """

    def concat_and_pad(piece_expr: str, pad_value: str) -> str:
        return f"flatten(transform(pieces, piece -> {piece_expr})) || array_repeat({pad_value}, int({length} - n_tokens))"

    prompt_mask = "array_repeat(false, int(piece.length - piece.loss_tokens))"
    sorted_pieces = "sort_array(collect_list(struct(offset, doc_id, length, loss_tokens, token_ids)))"
    columns = aliased_columns(
        input_ids=concat_and_pad("piece.token_ids", str(pad_id)),
        loss_mask=concat_and_pad(
            f"{prompt_mask} || array_repeat(true, int(piece.loss_tokens))", "false"
        ),
        position_ids=concat_and_pad("sequence(0, int(piece.length) - 1)", "0"),
        doc_ids="pieces.doc_id",
        piece_lengths="pieces.length",
    )
    sequences = pieces.groupBy("sequence_id").agg(
        *aliased_columns(pieces=sorted_pieces, n_tokens="sum(length)")
    )
    return sequences.select("sequence_id", "n_tokens", *columns)


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    limits: SequenceLimits,
    end_id: int,
) -> Iterator[_Piece]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], TOKENIZE_BATCH_SIZE):
            encoded = encoder.encode(batch["prompt"][chunk]), encoder.encode(
                batch["text"][chunk], end_id
            )
            prompts, texts = (np.split(ids, offsets[1:-1]) for ids, offsets in encoded)
            for doc_id, prompt_ids, text_ids in zip(
                batch["doc_id"][chunk].to_pylist(), prompts, texts, strict=True
            ):
                ids, start = np.concatenate([prompt_ids, text_ids]), 0
                while start < len(ids):
                    loss_start = max(start, len(prompt_ids))
                    end = min(
                        start + limits.tokens, loss_start + limits.loss_tokens, len(ids)
                    )
                    yield _Piece(
                        doc_id,
                        start,
                        end - start,
                        max(end - loss_start, 0),
                        len(ids),
                        ids[start:end],
                    )
                    start = end


def _pack_sequences(
    pieces: Iterator[_Piece],
    limits: SequenceLimits,
    pool_pieces: int,
    max_padding: int | None,
) -> Iterator[list[_Piece]]:
    """Fill sequences one at a time from a candidate pool, replacing each packed piece with the next input piece."""
    pool = list(islice(pieces, pool_pieces))
    capacity = np.array(limits, float)
    demands = np.array([_piece_demand(piece) for piece in pool], float).T.copy()
    n_pending = len(pool)
    while n_pending:
        sequence, remaining = [], capacity.copy()
        while (slot := find_best_fit(demands, remaining, capacity)) is not None:
            sequence.append(pool[slot])
            remaining -= demands[:, slot]
            pool[slot] = next(pieces, None)
            demands[:, slot] = _piece_demand(pool[slot]) if pool[slot] else capacity + 1
            n_pending -= pool[slot] is None
        if n_pending and max_padding is not None and remaining[0] > max_padding:
            prefix_demands = longest_prefix_demands(demands, remaining)
            if (slot := find_best_fit(prefix_demands, remaining, capacity)) is not None:
                prefix, pool[slot] = pool[slot].split(int(prefix_demands[0, slot]))
                demands[:, slot] = _piece_demand(pool[slot])
                sequence.append(prefix)
        yield sequence


def _piece_demand(piece: _Piece) -> tuple[int, int, int]:
    return piece.length, 1, piece.loss_tokens


def longest_prefix_demands(demands: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Return the demand of each piece's longest prefix that fits the ``remaining`` token and loss token capacity."""
    prompt_tokens = demands[0] - demands[2]
    length = np.maximum(np.minimum(remaining[0], prompt_tokens + remaining[2]), 1)
    return np.stack([length, demands[1], np.maximum(length - prompt_tokens, 0)])


def find_best_fit(
    demands: np.ndarray, remaining: np.ndarray, capacity: np.ndarray
) -> int | None:
    """Return the index of the best-scoring column of ``demands`` that fits ``remaining``, or None if none fits.

    The score is the dot product with ``remaining``, normalised by ``capacity``. Ties go to the first column.
    """
    scores = (
        (remaining / capacity**2)
        @ demands
        * (demands <= remaining[:, None]).all(axis=0)
    )
    best = int(scores.argmax())
    return best if scores[best] > 0 else None


def _to_record_batch(
    sequences: list[tuple[int, list[_Piece]]], as_bytes: bool
) -> pa.RecordBatch:
    numeric_rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            numeric_rows.append((*piece[:-1], sequence_id, offset))
            offset += piece.length
    id_arrays = [piece.ids for _, pieces in sequences for piece in pieces]
    ids = np.concatenate(id_arrays, dtype="<i4")
    offsets = arrays.lengths_to_offsets([len(arr) for arr in id_arrays])
    token_ids = (
        arrays.to_binary_array(ids, ids.itemsize * offsets)
        if as_bytes
        else arrays.to_list_array(ids, offsets)
    )
    columns = [
        pa.array(column, pa.int64()) for column in zip(*numeric_rows, strict=True)
    ]
    return pa.record_batch([*columns, token_ids], [*_NUMERIC_COLUMNS, "token_ids"])
