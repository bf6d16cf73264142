"""Queries that run each corpus operator with its production settings on the documents in a data directory.

Where an operator returns full texts or token ids, these queries return digests instead, which are
cheap to store and to compare between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, crc32, explode, lit

from convoqa.llm.curve_search import find_nearest_neighbours
from convoqa.llm.documents import (
    read_conversations,
    read_documents,
    read_labels,
    split_on_whitespace,
)
from convoqa.llm.jaccard_join import near_duplicate_groups
from convoqa.llm.line_dedup import remove_repeated_lines
from convoqa.llm.merge_dropout import decode_pieces, encode_pieces
from convoqa.llm.packing import (
    SequenceLimits,
    build_instruction_examples,
    pack_documents,
)
from convoqa.llm.quality_classifier import train_quality_model, with_quality_scores
from convoqa.llm.quality_rules import apply_quality_rules
from convoqa.llm.substring_dedup import remove_repeated_passages
from convoqa.llm.suffix_dedup import remove_repeated_bytes
from convoqa.llm.token_files import read_token_files, write_token_files
from convoqa.llm.tokenizing import ids_crc32, resolve_tokenizer_path
from convoqa.llm.vectors import read_embeddings
from convoqa.session import new_scratch_path, store

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Plain text counts every token towards the loss and can be split anywhere. Instruction examples stay intact if possible.
TEXT_LIMITS = SequenceLimits(tokens=2048, segments=512, loss_tokens=2048)
TEXT_PADDING = 16
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)

QUALITY_SCORE_THRESHOLD = 0.7
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 = 2"


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus, and summarise each document."""
    return remove_repeated_bytes(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and whether it passes all rules."""
    return apply_quality_rules(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('n_words', 'repeat_word_share')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, sf_dir))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and summarise each document."""
    return remove_repeated_passages(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(array_join({split_on_whitespace('text')}, ' '), 256) AS kept_sha256",
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_documents(spark, sf_dir),
        resolve_tokenizer_path(STORAGE_TOKENIZER),
        output_dir,
    )
    checksum = ids_crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 25% holdout set."""
    docs = read_documents(spark, sf_dir)
    model = train_quality_model(
        docs, read_labels(spark, sf_dir).filter(f"NOT ({HOLDOUT_PREDICATE})")
    )
    return with_quality_scores(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {QUALITY_SCORE_THRESHOLD}) AS predicted",
    )


def sentencepiece_dropout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document with 10% BPE dropout and check whether the pieces decode back to the original text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    encoded = encode_pieces(read_documents(spark, sf_dir), model_path)
    # The explode acts as an optimiser barrier, so Spark does not recompute the ids for the decoder.
    encoded = encoded.withColumn("piece_ids", explode(array("piece_ids")))
    return decode_pieces(encoded, model_path, into="decoded").selectExpr(
        "doc_id",
        "bigint(size(piece_ids)) AS n_pieces",
        "piece_ids",
        "sha2(decoded, 256) AS decoded_sha256",
        "decoded = coalesce(text, '') AS lossless",
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document piece."""
    return packed_pieces(read_documents(spark, sf_dir)).drop("token_ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece with its binary token ids and their checksum."""
    checksum = crc32("token_ids").alias("ids_crc32")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer_path, TEXT_LIMITS, as_bytes=True, max_padding=TEXT_PADDING
    ).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "token_ids",
    )


def instruction_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack prompt-answer pairs into 2,048-token sequences with at most 1,536 loss tokens, and return their positions."""
    # Materialise the examples first so that a retried task packs the same rows.
    examples = store(
        build_instruction_examples(read_conversations(spark, sf_dir)), "examples"
    )
    pieces = pack_documents(
        examples,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        INSTRUCTION_LIMITS,
        "prompt",
        as_bytes=True,
    )
    return pieces.selectExpr(
        "doc_id AS conv_id",
        "* EXCEPT (doc_id, token_ids)",
        "crc32(token_ids) AS ids_crc32",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove three-line spans that occurred earlier, and return each document's remaining text."""
    deduplicated = remove_repeated_lines(read_documents(spark, sf_dir))
    return deduplicated.selectExpr(
        "doc_id",
        "n_lines",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "text",
    )


def curve_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector, with recall measured against exact search."""
    vectors = read_embeddings(spark, sf_dir)
    result = find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
    return result.hits.withColumn("measured_recall", lit(result.recall))
