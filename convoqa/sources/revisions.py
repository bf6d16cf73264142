"""Incremental upserts by key that commit atomically across multiple tables."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from convoqa.functions.expressions import string_literals, aliased_columns
from convoqa.operators.relational import (
    size_aware_join,
    filter_wide_rows_by_keys,
    latest_per_key,
    filter_by_key_hashes,
)
from convoqa.session import store
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import TEXT_COMPRESSION, Table

Transform = Callable[[DataFrame], DataFrame]


class UpsertTableChain:
    """A base table and a chain of ``derived`` tables, each computed from the previous one and upserted together.

    An upsert appends a revision partition to each history table, then commits by recording that
    revision for the changed keys in a journal. Each table is a view over the latest committed revision
    of every key. Upserts are append-only, so a failed upsert has no visible effect on readers.
    """

    def __init__(
        self,
        namespace: Namespace,
        table: Table,
        key: str,
        derived: Mapping[Table, Transform] | None = None,
    ):
        self.namespace, self.key = namespace, key
        self._steps = {table: lambda df: df, **(derived or {})}
        self._journal = Table(
            f"{table.name}_journal",
            f"Which revision holds the rows of each key of {table.name}",
            table.layer,
            f"{key} {table.column_types[key]}, generation bigint, revision string, digest string",
            looked_up_by=key,
        )
        namespace.create(self._journal)
        journal_name = namespace.sql_name(self._journal)
        latest_sql = f"SELECT {key}, max_by(revision, generation) AS revision FROM {journal_name} GROUP BY {key}"
        for step_table in self._steps:
            namespace.create(_history(step_table))
            from_clause = f"{namespace.sql_name(_history(step_table))} LEFT SEMI JOIN ({latest_sql}) USING ({key}, revision)"
            namespace.create_view(
                step_table.name,
                f"SELECT {', '.join(step_table.columns)} FROM {from_clause}",
            )

    def upsert(self, df: DataFrame, force: bool = False) -> int:
        """Replace all rows for each key in ``df`` and return the number of changed keys.

        Keys whose rows are unchanged are skipped in every table unless ``force`` is set.
        """
        df = store(df, "upsert", TEXT_COMPRESSION)
        # Summing row hashes is order-independent and, unlike XOR, does not cancel out duplicate rows.
        digest_expr = "string(sum(cast(xxhash64(to_json(struct(*))) AS decimal(38))))"
        digests_df = df.groupBy(self.key).agg(*aliased_columns(digest=digest_expr))
        journal_df = filter_by_key_hashes(
            self.namespace.read(self._journal), df.select(self.key)
        )
        latest_df = latest_per_key(journal_df, [self.key], ["generation"])
        stored_digests_df = latest_df.selectExpr(
            self.key, "generation", "digest AS stored"
        )
        diff_df = digests_df.join(stored_digests_df.hint("merge"), self.key, "left")
        diff_df = store(
            diff_df.selectExpr("*", f"{force} OR NOT digest <=> stored AS differs"),
            "digests",
        )
        changed_df = diff_df.filter("differs")
        unchanged_keys_df = diff_df.filter("NOT differs").select(self.key)
        changed_count, total_count = diff_df.selectExpr(
            "count_if(differs)", "count(*)"
        ).first()
        revision = lit(uuid.uuid4().hex)
        if changed_count:
            df = df.dropna(subset=self.key)
            if changed_count < total_count:
                df = size_aware_join(
                    df, unchanged_keys_df, self.key, "left_anti"
                ).selectExpr(*df.columns)
            for table, transform in self._steps.items():
                self.namespace.append(
                    _history(table), transform(df).withColumn("revision", revision)
                )
                df = (
                    self.namespace.read(_history(table))
                    .filter(col("revision") == revision)
                    .drop("revision")
                )
            journal_columns = {
                "generation": expr("coalesce(generation, 0) + 1"),
                "revision": revision,
            }
            self.namespace.append(
                self._journal, changed_df.withColumns(journal_columns)
            )
        return changed_count

    def compact(self) -> None:
        """Compact each history table to a single revision of its current rows. Must not run during an upsert.

        Current rows are copied to a new revision and committed to the journal before old revisions
        are dropped, so a failure at any step leaves every table's visible rows unchanged.
        """
        revision = lit(uuid.uuid4().hex)
        for table in self._steps:
            self.namespace.append(
                _history(table), self.read(table).withColumn("revision", revision)
            )
        latest_df = latest_per_key(
            self.namespace.read(self._journal), [self.key], ["generation"]
        )
        self.namespace.overwrite(
            self._journal, latest_df.withColumn("revision", revision)
        )
        for history_table in map(_history, self._steps):
            self.namespace.overwrite(
                history_table,
                self.namespace.read(history_table).filter(col("revision") == revision),
            )

    def read(self, table: Table) -> DataFrame:
        """Return the current rows of ``table``. Unlike the view, this finds superseded rows using only key columns."""
        journal_df = self.namespace.read(self._journal)
        history_df = self.namespace.read(_history(table))
        # Pin the committed revisions to exclude failed upserts and any that start before the result is evaluated.
        revisions = journal_df.selectExpr("collect_set(revision)").first()[0]
        is_committed = (
            f"revision IN ({string_literals(revisions)})" if revisions else "false"
        )
        latest_df = (
            journal_df.filter(is_committed)
            .groupBy(self.key)
            .agg(*aliased_columns(revision="max_by(revision, generation)"))
        )
        return filter_wide_rows_by_keys(
            history_df.filter(is_committed), latest_df
        ).select(*table.columns)

    def generations(self) -> DataFrame:
        """Return each key's latest generation, which is the number of times it has been written."""
        return (
            self.namespace.read(self._journal)
            .groupBy(self.key)
            .agg(*aliased_columns(generation="max(generation)"))
        )


def _history(table: Table) -> Table:
    schema_ddl = f"{table.schema}, revision string"
    return replace(
        table,
        name=f"{table.name}_history",
        schema=schema_ddl,
        partition_by=("revision",),
        compression=TEXT_COMPRESSION,
    )
