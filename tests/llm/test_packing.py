import random
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from convoqa.llm import queries
from convoqa.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    find_best_fit,
    build_instruction_examples,
    pack_documents,
)
from convoqa.llm.queries import PACKING_TOKENIZER
from convoqa.llm.tokenizing import resolve_tokenizer_path
from tests.building import values
from tests.llm.corpora import (
    documents,
    generate_text,
    read_texts,
    generate_overlapping_texts,
)
from tests.llm.token_ids import crc32, encode_token_ids


def group_and_assert_contiguous(
    pieces, key_col: str, offset_col: str
) -> dict[int, list]:
    """Group pieces by ``key_col`` and assert that each group's pieces are contiguous from offset 0."""
    sorted_pieces = sorted(
        pieces, key=lambda piece: (piece[key_col], piece[offset_col])
    )
    groups = {
        key: list(group)
        for key, group in groupby(sorted_pieces, lambda piece: piece[key_col])
    }
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == list(
            accumulate((piece.length for piece in group[:-1]), initial=0)
        )
    return groups


@pytest.mark.parametrize("max_padding", [None, 0])
@pytest.mark.parametrize(
    ("limits", "pool"),
    [
        (SequenceLimits(), 2048),
        (SequenceLimits(64, 3, 40), 16),
        (SequenceLimits(500, 1, 900), 1),
    ],
)
def test_every_token_is_packed_exactly_once_within_limits(
    spark, limits, pool, max_padding
):
    texts = generate_overlapping_texts(1) | {
        5000: generate_text(random.Random(1), 30_000)
    }
    prompt_expr = "IF(doc_id % 2 = 0, repeat('Say more. ', 30), NULL) AS question"
    examples = documents(spark, texts).selectExpr("*", prompt_expr)
    options = {"prompt": "question", "pool_pieces": pool, "max_padding": max_padding}
    pieces = pack_documents(
        examples, resolve_tokenizer_path(PACKING_TOKENIZER), limits, **options
    ).collect()

    pieces_by_doc = group_and_assert_contiguous(pieces, "doc_id", "start")
    for example in examples.collect():
        prompt_ids = encode_token_ids(example.question, PACKING_TOKENIZER)[:-1]
        answer_ids = encode_token_ids(example.text, PACKING_TOKENIZER)
        doc_pieces = pieces_by_doc[example.doc_id]
        assert [
            token for piece in doc_pieces for token in piece.token_ids
        ] == prompt_ids + answer_ids
        assert sum(piece.loss_tokens for piece in doc_pieces) == len(answer_ids)
    for sequence in group_and_assert_contiguous(
        pieces, "sequence_id", "offset"
    ).values():
        assert (
            np.sum([(piece.length, 1, piece.loss_tokens) for piece in sequence], axis=0)
            <= limits
        ).all()


def test_assembled_sequences_are_padded_and_loss_mask_covers_only_answers(spark):
    texts = {
        1: "Yes.",
        2: None,
        None: "No, never.",
        3: generate_text(random.Random(1), 40),
    }
    examples = (
        documents(spark, texts).selectExpr("*", "'Is it so?' AS question").coalesce(1)
    )
    pieces = pack_documents(
        examples,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SequenceLimits(24, 3, 16),
        "question",
    ).checkpoint()
    pieces_by_sequence = group_and_assert_contiguous(
        pieces.collect(), "sequence_id", "offset"
    )
    prompt_ids = encode_token_ids("Is it so?", PACKING_TOKENIZER)[:-1]

    sequences = assemble_sequences(pieces, 24, pad_id=7).collect()
    assert len(sequences) == len(pieces_by_sequence) < pieces.count()
    for sequence in sequences:
        sequence_pieces = pieces_by_sequence[sequence.sequence_id]
        expected = [
            (token, piece.start + pos >= len(prompt_ids), pos)
            for piece in sequence_pieces
            for pos, token in enumerate(piece.token_ids)
        ]
        actual = list(
            zip(
                sequence.input_ids,
                sequence.loss_mask,
                sequence.position_ids,
                strict=True,
            )
        )
        assert actual == expected + [(7, False, 0)] * (24 - len(expected))
        assert sequence.doc_ids == [piece.doc_id for piece in sequence_pieces]
    assert assemble_sequences(pieces.limit(0)).collect() == []


def test_best_fit_prefers_alignment_with_remaining_capacity_over_length():
    capacity = np.array([100.0, 10, 50])
    demands = np.array([[60, 1, 0], [45, 1, 45], [90, 1, 50]]).T
    assert find_best_fit(demands, np.array([60, 9, 50]), capacity) == 1
    assert find_best_fit(demands, np.array([60, 9, 10]), capacity) == 0
    assert find_best_fit(demands, np.array([60, 0, 50]), capacity) is None


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = documents(spark, generate_overlapping_texts(2)).coalesce(1)
    sorted_dfs = (
        docs.orderBy("text", ascending=ascending).checkpoint()
        for ascending in (True, False)
    )
    asc_result, desc_result = (
        values(
            pack_documents(df, resolve_tokenizer_path(PACKING_TOKENIZER), pool_pieces=8)
        )
        for df in sorted_dfs
    )
    assert asc_result == desc_result


def test_packing_query_has_low_padding_and_no_shuffle(spark, sample_dir, plan):
    packed_df = queries.sequence_packing(spark, sample_dir)
    assert "Exchange" not in plan(packed_df)
    pieces = packed_df.collect()
    ids_by_doc = {
        doc_id: encode_token_ids(text, PACKING_TOKENIZER)
        for doc_id, text in read_texts(sample_dir).items()
    }

    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert all(
        piece.ids_crc32
        == crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(map(len, ids_by_doc.values())) > 0.99 * 2048 * len(
        group_and_assert_contiguous(pieces, "sequence_id", "offset")
    )


@pytest.mark.parametrize(
    ("shortest", "longest", "count"),
    [(12, 12, 9000), (1100, 1100, 120), (1025, 1500, 120)],
)
def test_fill_rate_stays_high_for_hard_to_pack_lengths(spark, shortest, longest, count):
    rng = random.Random(3)
    docs = documents(
        spark,
        {
            doc_id: " a" * (rng.randint(shortest, longest) - 1)
            for doc_id in range(count)
        },
    )
    pieces = queries.packed_pieces(docs.coalesce(1))
    assert values(pieces, "sum(length) / count(DISTINCT sequence_id) / 2048")[0] >= 0.98


def reference_pack(examples, limits, pool_size, max_padding):
    """Pack (doc_id, start, length, loss) tuples into sequences of such tuples. No example may exceed a limit."""
    pool = examples[:pool_size]
    queue = examples[pool_size:]
    sequences = []

    def find_best_slot(pieces):
        remaining = np.subtract(
            limits,
            np.sum(
                [(0, 0, 0), *((piece[2], 1, piece[3]) for piece in sequences[-1])],
                axis=0,
            ),
        )
        demands = {
            slot: (piece[2], 1, piece[3]) for slot, piece in enumerate(pieces) if piece
        }
        candidate_slots = [
            slot for slot, demand in demands.items() if all(demand <= remaining)
        ]
        return max(
            candidate_slots,
            key=lambda slot: sum(demands[slot] * remaining / np.square(limits)),
            default=None,
        )

    def find_longest_prefix(doc_id, start, length, loss):
        prefixes = [
            (doc_id, start, prefix_len, max(prefix_len - length + loss, 0))
            for prefix_len in range(1, length)
        ]
        return (
            None
            if find_best_slot(prefixes) is None
            else prefixes[find_best_slot(prefixes)]
        )

    while any(pool):
        sequences.append([])
        while (slot := find_best_slot(pool)) is not None:
            sequences[-1].append(pool[slot])
            pool[slot] = queue.pop(0) if queue else None
        prefixes = [piece and find_longest_prefix(*piece) for piece in pool]
        padding = limits.tokens - sum(piece[2] for piece in sequences[-1])
        if padding > max_padding and (slot := find_best_slot(prefixes)) is not None:
            sequences[-1].append(prefixes[slot])
            pool[slot] = tuple(
                np.add(
                    pool[slot],
                    (0, prefixes[slot][2], -prefixes[slot][2], -prefixes[slot][3]),
                )
            )
    return sequences


@pytest.mark.parametrize("max_padding", [2, 64])
def test_packing_matches_reference_implementation(spark, max_padding):
    rng = random.Random(4)
    limits = SequenceLimits(64, 4, 32)
    sizes = [(rng.randint(0, 30), rng.randint(1, 30)) for _ in range(150)]
    rows = [
        (doc_id, " a" * prompt_len, " b" * (answer_len - 1))
        for doc_id, (prompt_len, answer_len) in enumerate(sizes)
    ]
    examples = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    ).coalesce(1)
    options = {"prompt": "question", "pool_pieces": 6, "max_padding": max_padding}
    pieces = pack_documents(
        examples, resolve_tokenizer_path(PACKING_TOKENIZER), limits, **options
    ).collect()

    unsplit_examples = [
        (doc_id, 0, sum(size), size[1]) for doc_id, size in enumerate(sizes)
    ]
    actual = [
        [piece[:4] for piece in sequence]
        for sequence in group_and_assert_contiguous(
            pieces, "sequence_id", "offset"
        ).values()
    ]
    assert actual == reference_pack(unsplit_examples, limits, 6, max_padding)


def test_instruction_packing_is_constrained_by_loss_token_limit(spark, sample_dir):
    sequences = group_and_assert_contiguous(
        queries.instruction_packing(spark, sample_dir).collect(),
        "sequence_id",
        "offset",
    ).values()
    usage = np.array(
        [
            np.sum([(piece.length, 1, piece.loss_tokens) for piece in sequence], axis=0)
            for sequence in sequences
        ]
    )
    turns = {
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    }

    answers = [
        encode_token_ids(text, PACKING_TOKENIZER)
        for *_, role, text in turns
        if role == "assistant"
    ]
    assert usage[:, 2].sum() == sum(map(len, answers))
    assert (usage <= queries.INSTRUCTION_LIMITS).all()
    assert np.mean(usage[:, 2] > 0.98 * queries.INSTRUCTION_LIMITS.loss_tokens) > 0.5


def test_instruction_examples_handle_null_duplicate_and_unanswered_turns(spark):
    # Synthetic conversation turns.
    turns = [
        (1, 0, "user", "b"),
        (1, 0, None, "a"),
        (1, 1, "assistant", "x"),
        (1, 1, "assistant", "x"),
    ]
    turns += [
        (1, 2, "assistant", None),
        (None, None, "assistant", "y"),
        (2, 0, "user", "unanswered"),
    ]
    conversations = spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"
    )
    conversations = conversations.selectExpr("*", "0 AS prompt")
    assert values(build_instruction_examples(conversations)) == [
        (None, None, "y"),
        (1, None, None),
        (1, "a", "x"),
    ]
    assert build_instruction_examples(conversations.limit(0)).isEmpty()
