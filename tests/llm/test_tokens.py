import random
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from convoqa.llm import queries, tokenizing
from convoqa.llm.token_files import (
    TokenFileLayout,
    read_manifest,
    read_token_files,
    read_token_range,
    write_token_files,
)
from convoqa.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.building import values
from tests.llm.corpora import (
    documents,
    generate_text,
    read_texts,
    generate_overlapping_texts,
)
from tests.llm.token_ids import crc32, encode_token_ids

_FRAGMENTS = [
    *" \n\t\r.,'~aZs3!é́\xa0　\x1c\x85🙂Σİ",
    "  ",
    "'ll",
    "word",
    "~ ~",
    "<|endoftext|>",
]
_FRAGMENTS += [
    *';:?")]#*$%&@+=/×÷Éßÿ',
    " J",
    "\u030c",
    "\u0338",
    "\nWord",
    " <|ENDOFTEXT|>",
    " 'S",
]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text())


@pytest.mark.parametrize("name", [queries.STORAGE_TOKENIZER, queries.PACKING_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), end_id=1)
    assert encoder(name).by_word
    assert [ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))] == [
        encode_token_ids(text, name) for text in texts
    ]


def test_case_and_whitespace_are_normalized_only_if_tokenizer_ignores_them():
    assert (
        encoder(queries.STORAGE_TOKENIZER).folds
        and not encoder(queries.PACKING_TOKENIZER).folds
    )


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 2)
    for text in ("one two three", "three four one"):
        assert encoder(queries.STORAGE_TOKENIZER).encode(pa.array([text]), end_id=1)[
            0
        ].tolist() == encode_token_ids(text)


def test_falls_back_to_full_text_encoding_when_merges_span_spaces():
    cross_word_encoder = Encoder(
        Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).to_str()
    )
    assert not cross_word_encoder.by_word
    assert cross_word_encoder.encode(pa.array(["s s", None]))[0].tolist() == [2, 0]


def test_applies_cross_word_merge_not_covered_by_probe_texts():
    symbols = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "of", "ofĠ"]
    vocabulary = {symbol: token_id for token_id, symbol in enumerate(symbols)}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("o", "f"), ("of", "Ġ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    ids = Encoder(tokenizer.to_str()).encode(pa.array(["of it"]))[0].tolist()
    assert ids == tokenizer.encode("of it").ids and ids[0] == vocabulary["ofĠ"]


def test_large_input_gets_more_shards_than_shuffle_partitions(
    spark, corpus_dir, tmp_path
):
    source_path = Path(corpus_dir, "documents.parquet")
    layout = TokenFileLayout(shard_bytes=source_path.stat().st_size // 20)
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        spark.read.parquet(str(source_path)),
        resolve_tokenizer_path(queries.STORAGE_TOKENIZER),
        output_dir,
        layout=layout,
    )
    assert read_manifest(spark, output_dir).count() in (20, 21)


@pytest.fixture(scope="module")
def texts():
    return dict(
        sorted(
            (
                generate_overlapping_texts(1)
                | {5000: generate_text(random.Random(1), 300_000)}
            ).items()
        )
    )


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, texts, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus") / request.param
    layout = TokenFileLayout(request.param, row_group_bytes=4096, page_rows=4)
    write_token_files(
        documents(spark, texts),
        resolve_tokenizer_path(queries.STORAGE_TOKENIZER),
        str(output_dir),
        layout=layout,
    )
    return output_dir


def test_token_files_round_trip_in_doc_id_order(spark, texts, written):
    encoded_docs = [encode_token_ids(text) for text in texts.values()]
    expected = list(
        zip(
            texts,
            accumulate(map(len, encoded_docs[:-1]), initial=0),
            map(len, encoded_docs),
            encoded_docs,
            strict=True,
        )
    )
    assert values(read_token_files(spark, str(written))) == expected
    assert values(read_manifest(spark, str(written)), "sum(n_docs)") == [len(texts)]
    assert pq.read_table(written / "tokens")["doc_id"].to_pylist() == list(texts)


def test_token_files_have_configured_encoding_row_groups_and_page_indexes(written):
    footers = [
        pq.read_metadata(path) for path in (written / "tokens").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    expected_encoding = {
        "dictionary": "RLE_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[written.name]
    assert len(row_groups) > len(footers)
    assert any(expected_encoding in group.column(4).encodings for group in row_groups)
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )


def test_reads_use_predicate_pushdown_and_column_pruning(spark, written, plan):
    query_plan = plan(
        read_token_files(spark, str(written))
        .filter("doc_id = 7")
        .select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,7)" in query_plan and "token_ids" not in query_plan


def test_reads_token_ranges_across_shards(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = {doc_id: f"text number {doc_id}" for doc_id in range(12)}
    write_token_files(
        documents(spark, texts),
        resolve_tokenizer_path(queries.STORAGE_TOKENIZER),
        str(tmp_path),
    )
    token_stream = [
        token for text in texts.values() for token in encode_token_ids(text)
    ]

    assert read_manifest(spark, str(tmp_path)).count() > 1
    for start, end in ((0, 4), (5, 6), (3, 41), (48, 999), (7, 7)):
        pieces = values(
            read_token_range(spark, str(tmp_path), start, end), "start", "token_ids"
        )
        assert [token for _, ids in pieces for token in ids] == token_stream[start:end]


def test_heavily_duplicated_row_is_spread_across_shards(spark, tmp_path):
    skewed_df = spark.range(4000, numPartitions=8).selectExpr(
        "7 AS doc_id", "'the same text' AS text"
    )
    write_token_files(
        skewed_df, resolve_tokenizer_path(queries.STORAGE_TOKENIZER), str(tmp_path)
    )
    tokens_per_doc = len(encode_token_ids("the same text"))

    assert max(values(read_manifest(spark, str(tmp_path)), "n_docs")) <= 2000
    assert values(read_token_files(spark, str(tmp_path)), "start") == list(
        range(0, 4000 * tokens_per_doc, tokens_per_doc)
    )


def test_query_reports_offsets_and_checksums(spark, corpus_dir):
    texts = dict(sorted(read_texts(corpus_dir).items()))
    encoded_docs = [encode_token_ids(text) for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, encoded_docs[:-1]), initial=0),
        map(len, encoded_docs),
        map(crc32, encoded_docs),
        strict=True,
    )
    assert values(queries.token_files(spark, corpus_dir)) == list(expected)
