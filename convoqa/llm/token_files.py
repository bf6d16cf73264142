"""Store a tokenized corpus as Parquet list columns, optimized for selective and metadata-only reads.

``tokens`` holds one file (shard) per ``doc_id`` range, with documents in ascending order.
``manifest`` has one row per shard with the shard's start offset in the global token stream.
Documents store only shard-relative offsets, so all shards can be written in parallel and each
text is tokenized only once.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from convoqa.functions.expressions import aliased_columns
from convoqa.llm import arrays
from convoqa.llm.batches import iter_chunk_slices
from convoqa.llm.tokenizing import (
    END_OF_DOCUMENT_ID,
    TOKENIZE_BATCH_SIZE,
    broadcast_encoder,
)
from convoqa.operators.relational import size_aware_join
from convoqa.session import estimate_source_bytes

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_start long, shard_end long, token_ids array<int>"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and sizing options for token files.

    ``dictionary`` encoding stores each id in the fewest bits needed for a row group's distinct ids, and
    ``delta`` stores bit-packed differences. Readers prune row groups by their statistics and pages by
    the page index. Each shard holds the tokens for up to roughly ``shard_bytes`` of input.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 64
    compression: str = "zstd"
    shard_bytes: int = 256 * 2**20

    def options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Unknown encoding {self.encoding!r}; choose dictionary or delta."
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.size.statistics.enabled": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


DEFAULT_LAYOUT = TokenFileLayout()


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    end_id: int = END_OF_DOCUMENT_ID,
    layout: TokenFileLayout = DEFAULT_LAYOUT,
) -> None:
    """Tokenize ``docs`` and write them to a new ``output_dir``, sorted by ``doc_id`` and each followed by ``end_id``.

    Writes ``spark.sql.shuffle.partitions`` shards, or more if the input size requires it. The manifest
    is written last, so a partially written corpus cannot be read. The tokenizer file is only needed
    on the driver.

    Null texts are treated as empty and produce only ``end_id``; long texts are not truncated. Duplicate
    rows are all stored. Ties on ``doc_id`` are broken by text hash, and null ids sort last. Empty input
    gives an empty corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], 2 * TOKENIZE_BATCH_SIZE):
                ids, offsets = get_encoder().encode(batch["text"][chunk], end_id)
                shard_offsets = {
                    "shard_start": tokens_written + offsets[:-1],
                    "shard_end": tokens_written + offsets[1:],
                }
                passthrough = {name: batch[name][chunk] for name in ("doc_id", "shard")}
                yield pa.record_batch(
                    passthrough
                    | shard_offsets
                    | {"token_ids": arrays.to_list_array(ids, offsets)}
                )
                tokens_written += len(ids)

    sort_keys = asc_nulls_last("doc_id"), "variant"
    keyed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS variant", "text"
    )
    # Salt with the input partition id so that heavily duplicated rows spread across shards instead of skewing one.
    keyed_docs = keyed_docs.withColumn("origin", spark_partition_id())
    partitioned = keyed_docs.repartitionByRange(
        _shard_count(docs, layout), *sort_keys, "origin"
    )
    shards = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    shards.mapInArrow(tokenize, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).parquet(f"{output_dir}/tokens")

    shard_aggs = aliased_columns(
        n_docs="count(*)",
        first_doc_id="min(doc_id)",
        last_doc_id="max(doc_id)",
        n_tokens="max(shard_end)",
    )
    shard_stats = _stored(spark, output_dir).groupBy("shard").agg(*shard_aggs)
    manifest = shard_stats.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def _shard_count(docs: DataFrame, layout: TokenFileLayout) -> int:
    # Planner size estimates are only reliable for file sources, so fall back to the partition count for others.
    size_bytes = estimate_source_bytes(docs) if docs.inputFiles() else math.inf
    min_shards = (
        math.ceil(size_bytes / layout.shard_bytes)
        if size_bytes < 2**56
        else docs.rdd.getNumPartitions()
    )
    return max(
        min_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``n_docs``, ``first_doc_id``, ``last_doc_id``, ``n_tokens`` and ``start`` for each ``shard``."""
    return spark.read.parquet(f"{corpus_dir}/manifest")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids`` for each document.

    Filters on ``doc_id`` are pushed down to the page level, and ``token_ids`` is read only if selected.
    """
    return _placed(_stored(spark, corpus_dir), read_manifest(spark, corpus_dir))


def read_token_range(
    spark: SparkSession, corpus_dir: str, start: int, end: int
) -> DataFrame:
    """Like ``read_token_files``, but sliced to the range ``[start, end)`` of the global token stream."""
    shards = read_manifest(spark, corpus_dir).filter(
        f"greatest(start, {start}) < least(start + n_tokens, {end})"
    )
    first, last = shards.selectExpr(
        "min(struct(shard, start))", "max(struct(shard, start))"
    ).first()
    predicate = "false"
    if first:
        predicate = (
            f"(shard > {first.shard} OR shard = {first.shard} AND shard_end > {start - first.start}) AND "
            f"(shard < {last.shard} OR shard = {last.shard} AND shard_start < {end - last.start})"
        )
    start_expr = f"greatest(start, {start})"
    length_expr = f"least(start + n_tokens, {end}) - {start_expr}"
    ids_expr = f"slice(token_ids, int({start_expr} - start) + 1, int({length_expr}))"
    documents = _placed(_stored(spark, corpus_dir).filter(predicate), shards)
    return documents.select(
        "doc_id",
        *aliased_columns(start=start_expr, n_tokens=length_expr, token_ids=ids_expr),
    )


def _stored(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{corpus_dir}/tokens")


def _placed(documents: DataFrame, manifest: DataFrame) -> DataFrame:
    return size_aware_join(
        documents, manifest.select("shard", "start"), "shard"
    ).selectExpr(
        "doc_id",
        "start + shard_start AS start",
        "shard_end - shard_start AS n_tokens",
        "token_ids",
    )
