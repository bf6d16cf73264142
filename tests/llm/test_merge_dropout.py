import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from convoqa.llm import arrays, queries
from convoqa.llm.merge_dropout import (
    Segmentation,
    Vocabulary,
    decode_pieces,
    encode_pieces,
)
from convoqa.llm.tokenizing import resolve_tokenizer_path
from tests.building import values
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_text,
    read_texts,
    generate_overlapping_texts,
)

_FRAGMENTS = st.sampled_from(
    ["the", "ing", "e" * 70, " ", " " * 70, "\n", "▁", "番号"]
) | st.text(max_size=4)


def get_model_path() -> str:
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_model_path())


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary.read(get_model_path())


def reference_bpe_encode(text: str, key: int, dropout: float) -> list[int]:
    """Encode text with BPE-dropout, applying one merge at a time.

    Each step applies the highest-scoring merge in the whole text that is not dropped by the
    keyed hash, until no such merge remains.
    """

    def lookup_piece_id(symbol: str) -> int:
        return 0 if "▁" in symbol else library().piece_to_id(symbol.replace(" ", "▁"))

    def encode_with_byte_fallback(symbol: str) -> list[int]:
        return (
            [lookup_piece_id(symbol)]
            if lookup_piece_id(symbol)
            else [lookup_piece_id(f"<0x{byte:02X}>") for byte in symbol.encode()]
        )

    def is_merge_kept(pos: int, merged_id: int) -> bool:
        position_key = arrays.mix64(
            np.array([(key + (pos + 1) * arrays.GOLDEN_GAMMA) % 2**64], np.uint64)
        ).item()
        return (position_key ^ merged_id) * arrays.MIX_MULTIPLIERS[
            0
        ] % 2**64 >= dropout * 2**64

    symbols = dict(enumerate(text and f" {text}"))
    while True:
        pairs = (
            (pos, lookup_piece_id(left + symbols[pos + len(left)]))
            for pos, left in list(symbols.items())[:-1]
        )
        candidates = [
            (-library().get_score(merged_id), pos)
            for pos, merged_id in pairs
            if merged_id and is_merge_kept(pos, merged_id)
        ]
        if not candidates:
            return [
                token
                for symbol in symbols.values()
                for token in encode_with_byte_fallback(symbol)
            ]
        pos = min(candidates)[1]
        symbols[pos] += symbols.pop(pos + len(symbols[pos]))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(_FRAGMENTS, max_size=5).map("".join), min_size=1, max_size=3),
    st.sampled_from([0, 0.3, 1]),
)
def test_batched_segmentation_matches_reference_and_round_trips(texts, dropout):
    ids = Segmentation(
        vocabulary(), pa.array(texts), np.arange(len(texts)), dropout
    ).ids()
    assert ids.to_pylist() == [
        reference_bpe_encode(text, key, dropout) for key, text in enumerate(texts)
    ]
    assert vocabulary().spell(ids).to_pylist() == [text.encode() for text in texts]


def test_zero_dropout_matches_sentencepiece(spark, corpus_dir):
    texts = (
        read_texts(corpus_dir)
        | generate_overlapping_texts(1)
        | {5000: generate_text(random.Random(1), 60_000), 5001: "ab" * 200_000}
    )
    for doc_id, row in index_by_doc_id(
        encode_pieces(documents(spark, texts), get_model_path(), dropout=0)
    ).items():
        assert row.piece_ids == library().encode(texts[doc_id] or "")


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(spark):
    duplicates_df = documents(
        spark, dict.fromkeys(range(8), generate_text(random.Random(1), 200))
    )

    def collect_piece_ids(docs, **options):
        return [
            tuple(ids)
            for _, ids in values(
                encode_pieces(docs, get_model_path(), **options), "doc_id", "piece_ids"
            )
        ]

    baseline = collect_piece_ids(duplicates_df)
    assert baseline == collect_piece_ids(duplicates_df.coalesce(1))
    assert len({*baseline, *collect_piece_ids(duplicates_df, seed=1)}) == 16
    assert (
        len(collect_piece_ids(duplicates_df, dropout=0)[0])
        < len(baseline[0])
        < len(collect_piece_ids(duplicates_df, dropout=0.5)[0])
    )


def test_skipped_merge_fraction_matches_dropout_rate():
    ids = Segmentation(
        vocabulary(), pa.array(["a " * 9_999 + "a"]), np.array([7]), 0.1
    ).ids()
    assert len(ids[0]) - 10_000 == pytest.approx(1000, abs=100)


def test_decoding_tolerates_null_special_and_invalid_ids(spark):
    hello_ids = library().encode("Hello")
    partial_utf8_id = library().piece_to_id("<0xE7>")
    df = spark.createDataFrame(
        [([1, *hello_ids, None, -4, 10**6, partial_utf8_id],), (None,)],
        "piece_ids array<int>",
    )
    assert values(decode_pieces(df, get_model_path()), "text") == ["", "Hello�"]


def test_rejects_out_of_range_dropout(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        encode_pieces(documents(spark, {}), get_model_path(), dropout=10)


def test_query_encodes_once_and_is_lossless(spark, corpus_dir, plan):
    result = queries.sentencepiece_dropout(spark, corpus_dir)
    assert plan(result).count("xxhash64") == 1
    assert set(values(result, "lossless")) == {True}
