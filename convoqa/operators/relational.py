"""Skew-resistant relational operators: joins, key filters, deduplication and ranking."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from convoqa.functions.expressions import (
    literal,
    string_literals,
    aliased_columns,
    record,
)
from convoqa.session import is_large, materialize, store

SortOrder = Sequence[Column | str]

MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 128 * 2**20
MAX_LISTED_KEYS = 5000

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not the case
    for a side just aggregated on the join key. Adding the key's hash to the join keys forces a separate
    shuffle on each side. A side that turns out to be small is still broadcast instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = f"xxhash64({', '.join(keys)}) AS key_hash"
    joined = left.selectExpr("*", key_hash).join(
        right.selectExpr("*", key_hash), ["key_hash", *keys], how
    )
    return joined.drop("key_hash")


def size_aware_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to ``lookup``, measuring it first and broadcasting it only if it is within the row and byte limits.

    AQE detects that one side is small only after it has started shuffling the other.
    """
    return _join_by_size(rows, materialize(lookup), on, how)


def _join_by_size(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    byte_lengths = (
        f"coalesce(octet_length(string({name})), 0)" for name in lookup.columns
    )
    row_count, size_bytes = lookup.selectExpr(
        "count(*)", f"coalesce(sum(0L + {' + '.join(byte_lengths)}), 0)"
    ).first()
    if row_count <= MAX_BROADCAST_KEYS and size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), on, how)
    return skew_join(rows, lookup.hint("merge"), on, how)


def iter_key_batches(
    keys: DataFrame, order: SortOrder, size: int | None = None
) -> Iterator[DataFrame]:
    """Yield the narrow ``keys`` DataFrame in consecutive, non-empty batches small enough to broadcast.

    Use this to look up any number of rows that are too large to shuffle.
    """
    keys = materialize(keys)
    size = size or MAX_BROADCAST_KEYS
    key_count = keys.count()
    numbered = (
        add_global_row_number(keys, order)
        if key_count > size
        else keys.withColumn("place", lit(1))
    )
    for offset in range(0, key_count, size):
        yield numbered.filter(f"place > {offset} AND place <= {offset + size}").drop(
            "place"
        )


def filter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join ``rows`` to ``filter_keys`` on all the key columns, or anti-join if ``how`` is ``left_anti``.

    A small key set is broadcast to avoid shuffling a large table. If the keys of a semi-join fit in an
    IN predicate, the scan also skips buckets and row groups that contain none of them.
    """
    keys = filter_keys.distinct()
    if not is_large(rows):
        return skew_join(rows, keys, keys.columns, how).selectExpr(*rows.columns)
    keys = materialize(keys)
    candidates = push_down_key_filters(rows, keys) if how == "left_semi" else rows
    return _join_by_size(candidates, keys, keys.columns, how).selectExpr(*rows.columns)


def filter_by_key_hashes(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Approximate ``filter_by_keys`` using key hashes. Use only where rare false positives do not affect correctness.

    Only the hashes are materialized and broadcast, and they are much smaller than most IDs.
    """
    hash_expr = f"xxhash64({', '.join(filter_keys.columns)}) AS wanted_hash"
    candidates = (
        push_down_key_filters(rows, filter_keys.distinct()) if is_large(rows) else rows
    )
    hashes = filter_keys.dropna().selectExpr(hash_expr).distinct()
    return size_aware_join(
        candidates.selectExpr("*", hash_expr), hashes, "wanted_hash", "left_semi"
    ).drop("wanted_hash")


def sieve(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Approximate ``filter_by_keys`` with a Bloom filter, without shuffling ``rows`` for any number of keys.

    The filter is a table of bounded size in which each key sets five bits in one slot. The false positive
    rate is about 1% at five million keys, and rises as more are added.
    """
    hash_expr = f"xxhash64({', '.join(filter_keys.columns)}) AS sieve_hash"
    slot_expr = f"pmod(shiftright(sieve_hash, 32), {MAX_BROADCAST_KEYS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(sieve_hash, {6 * i}) & 63))" for i in range(5)
    )
    hashes = filter_keys.dropna().selectExpr(hash_expr)
    bloom_filter = store(
        hashes.groupBy(*aliased_columns(sieve_slot=slot_expr)).agg(
            *aliased_columns(sieve_bits=f"bit_or({bitmask})")
        ),
        "sieve",
    )
    if is_large(rows) and bloom_filter.count() <= MAX_LISTED_KEYS:
        rows = push_down_key_filters(rows, filter_keys.distinct())
    might_contain = F.expr(
        f"sieve_slot = {slot_expr} AND (sieve_bits | {bitmask}) = sieve_bits"
    )
    return (
        rows.selectExpr("*", hash_expr)
        .join(broadcast(bloom_filter), might_contain, "left_semi")
        .drop("sieve_hash")
    )


def filter_wide_rows_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Return the same rows as ``filter_by_keys``, optimized for wide ``rows`` that nearly all match. Scans them twice.

    Unmatched keys are found by shuffling only the key columns. Full rows are shuffled only if the
    unmatched keys are too large to broadcast.
    """
    keys = filter_keys.columns
    non_null_rows = rows.dropna(subset=keys)
    unmatched_keys = (
        non_null_rows.select(*keys)
        .distinct()
        .join(filter_keys.hint("merge"), keys, "left_anti")
    )
    return size_aware_join(non_null_rows, unmatched_keys, keys, "left_anti").selectExpr(
        *rows.columns
    )


def avoid_large_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent broadcasting ``rows``, unless the row count is small.

    Spark estimates size from compressed files, so it greatly underestimates a narrow projection of a wide table.
    """
    return rows.hint("merge") if rows.count() > MAX_LISTED_KEYS else rows


def push_down_key_filters(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` on each string column of a small ``keys`` set. Unlike a join, a filter is pushed down to Parquet."""
    string_cols = [name for name, data_type in keys.dtypes if data_type == "string"]
    collected_keys = (
        collect_at_most(keys.select(*string_cols).dropna(), MAX_LISTED_KEYS)
        if string_cols
        else None
    )
    if collected_keys is None:
        return rows
    conditions = (
        f"{name} IN ({string_literals(sorted({key[name] for key in collected_keys}))})"
        for name in string_cols
    )
    return rows.filter(" AND ".join(conditions) if collected_keys else "false")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts last by ``order`` and then by the remaining columns.

    This is an aggregation, so each task shuffles only one row per key.
    """
    return _pick_row_per_key(rows, keys, "max", order)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, but keep the row that sorts first. Nulls sort first."""
    return _pick_row_per_key(rows, keys, "min", order)


def _pick_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func: str, order: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    agg_cols = aliased_columns(
        chosen=f"{agg_func}(struct({', '.join(dict.fromkeys([*order, *value_cols]))}))"
    )
    return (
        rows.groupBy(*keys)
        .agg(*agg_cols)
        .selectExpr(*keys, *(f"chosen.{name}" for name in value_cols))
    )


def top_k(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based row number in a leading ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, with their row number in ``rank_col``.

    Each task limits its rows to ``k`` per key before the shuffle.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {k}")


def add_global_row_number(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add a 1-based row number by ``order`` as ``place``, without moving all rows to a single partition.

    Rows are range-partitioned and numbered within each partition; only the partition sizes go to one task.
    Ties are broken by source partition ID, so that equal rows can also span several partitions.
    """
    partitioned = rows.withColumn("origin", spark_partition_id()).repartitionByRange(
        *order, "origin"
    )
    with_ids = materialize(
        partitioned.sortWithinPartitions(*order).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    numbered = with_ids.selectExpr("*", f"shiftright(serial, {_ROW_BITS}) AS part")
    partition_offsets = (
        numbered.groupBy("part")
        .agg(*aliased_columns(size="count(*)", first_serial="min(serial)"))
        .selectExpr(
            "part", "sum(size) OVER (ORDER BY part) - size - first_serial + 1 AS shift"
        )
    )
    return numbered.join(broadcast(partition_offsets), "part").selectExpr(
        "serial + shift AS place", *rows.columns
    )


def with_columns_evaluated_once(rows: DataFrame, **exprs: str) -> DataFrame:
    """Add columns in order, evaluating each only once even if SQL lambda functions reference it later.

    Catalyst would inline a plain projection into such a lambda, but does not inline a generator.
    """
    for name, expr in exprs.items():
        rows = rows.withColumn(name, explode(array(F.expr(expr))))
    return rows


def unpivot_expr(label: str, fields_by_label: Mapping[str, Mapping[str, str]]) -> str:
    """Build a generator expression that unpivots a wide row into one row per label in a single pass."""
    structs = (
        record(**{label: literal(name)}, **fields)
        for name, fields in fields_by_label.items()
    )
    return f"inline(array({', '.join(structs)}))"


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union all ``parts`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def collect_at_most(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect ``rows`` to the driver, or return None if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    return collected if len(collected) <= limit else None
