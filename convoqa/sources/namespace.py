"""A catalog database of Parquet tables, all stored under one folder."""

import hashlib
import re
from collections.abc import Callable, Iterable
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession

from convoqa.functions.expressions import literal, string_literals, aliased_columns
from convoqa.session import new_scratch_path
from convoqa.sources import storage
from convoqa.sources.tables import Table

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class StagedVersion(NamedTuple):
    """A written but unpublished table version, with the metrics observed during the write."""

    table: Table
    version: int
    columns: str
    measures: dict[str, object]


class Namespace:
    """A database of job output tables, queryable in SQL as ``<name>.<table>``.

    Parquet files are immutable, so ``overwrite`` writes ``<location>/<table>/v<n>`` alongside the
    previous version and then updates the catalog location. ``replace_partitions`` does the same for
    individual partitions. A job can therefore read the data it is replacing, and a failed job loses
    no data. Folders listed by ``superseded`` remain in storage until the owner expires them. Without
    a persistent metastore, tables are recovered from the folder layout. Each table supports only one
    writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark, self._opened = spark, set()
        self.location = storage.qualify_path(spark, str(location))
        self.name = (
            name or f"convoqa_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"A namespace is named with letters, digits and underscores, not {self.name!r}."
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {literal(self.location)}"
        )
        catalog_location = dict(spark.sql(f"DESCRIBE DATABASE {self.name}").collect())[
            "Location"
        ]
        if self.location not in (catalog_location, unquote(catalog_location)):
            raise ValueError(
                f"The database {self.name} already exists, in {catalog_location}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Create an empty namespace inside the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark, "namespace"))

    def sql_name(self, table: Table) -> str:
        return f"{self.name}.{table.name}"

    def stream_checkpoint(self, table: Table) -> str:
        """Return the checkpoint location for the stream that writes to ``table``."""
        return f"{self.location}/checkpoints/{table.name}"

    def create(self, table: Table, like: DataFrame | None = None) -> None:
        """Create the table if it does not exist, using its declared schema or else the schema of ``like``."""
        if self.spark.catalog.tableExists(self.sql_name(table)):
            if table.partition_by and table.name not in self._opened:
                # The previous writer may have failed after committing partitions but before updating the catalog.
                self._point_at_replacements(table, latest_only=True)
            return
        version = self._current_version(table)
        storage.create_directory(self.spark, self._folder(table, version))
        schema_ddl = table.schema or (
            None if like is None else like.schema.toNullable().toDDL()
        )
        if schema_ddl and table.partition_as:
            schema_ddl += f", {table.partition_by[0]} string"
        self._register(table, version, schema_ddl)

    def read(self, table: Table) -> DataFrame:
        """Read the table. A missing table with a declared schema is created empty."""
        return (
            self._stored(table).drop(*table.partition_by)
            if table.partition_as
            else self._stored(table)
        )

    def find(self, table: Table) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        exists = self.spark.catalog.tableExists(
            self.sql_name(table)
        ) or self._complete_versions(table)
        return self.read(table) if exists else None

    def read_if_any(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame with its declared schema without creating the table."""
        df = self.find(table)
        return (
            self.spark.createDataFrame([], table.schema).limit(0) if df is None else df
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name and dropping any that are not in the table."""
        self._insert(table, rows, overwrite=False)

    def overwrite_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` in place. Use this for data that can be regenerated."""
        self._insert(table, rows, overwrite=True)

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions_to_clear: Iterable[str] = ()
    ) -> None:
        """Write the partitions present in ``rows`` to a new folder, then swap them in through the catalog.

        The table must have exactly one partition column. Partitions in ``partitions_to_clear`` are
        replaced even if ``rows`` has no data for them.
        """
        self.create(table, like=rows)
        (partition_col,), prefix = table.partition_by, self._replacement_prefix(table)
        folder = f"{prefix}{max(storage.list_path_numbers(self.spark, prefix), default=0) + 1}"
        aligned_df = _with_partition_column(table, rows).to(
            self.spark.table(self.sql_name(table)).schema
        )
        aligned_df.write.options(
            **table.parquet_options, **_NO_SUCCESS_MARKER_OPTIONS
        ).parquet(folder, partitionBy=partition_col)
        for value in set(partitions_to_clear) - self._partitions_in(folder).keys():
            storage.create_directory(
                self.spark, f"{folder}/{partition_col}={quote(value, safe='')}"
            )
        storage.create_marker_file(self.spark, f"{folder}/_SUCCESS")
        self._point_at_replacements(table, latest_only=True)

    def overwrite(
        self, table: Table, rows: DataFrame, /, **metrics: str
    ) -> dict[str, object]:
        """Replace the table's data and schema, and return the aggregate ``metrics`` observed during the write."""
        staged = self.draft(table, rows, **metrics)
        self.publish(staged)
        return staged.measures

    def draft(self, table: Table, rows: DataFrame, /, **metrics: str) -> StagedVersion:
        """Stage the table's next version, which is not visible to readers until it is published."""
        observation = Observation()
        rows = _with_partition_column(
            table,
            rows.observe(observation, *aliased_columns(**metrics)) if metrics else rows,
        )
        version = max(self._versions(table), default=0) + 1
        writer = rows.write.options(
            **table.parquet_options, **_NO_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(
            self._folder(table, version), partitionBy=list(table.partition_by) or None
        )
        return StagedVersion(
            table,
            version,
            rows.schema.toNullable().toDDL(),
            observation.get if metrics else {},
        )

    def publish(self, staged: StagedVersion) -> None:
        """Make a staged version current. An unpartitioned table with an unchanged schema stays available throughout."""
        table = staged.table
        name = self.sql_name(staged.table)
        exists = self.spark.catalog.tableExists(name)
        folder = self._folder(table, staged.version)
        if exists and self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} was not made by this library, and replacing it would delete its files."
            )
        storage.create_marker_file(self.spark, f"{folder}/_SUCCESS")
        if (
            exists
            and not table.partition_by
            and self.spark.table(name).schema.toDDL() == staged.columns
        ):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(folder)}")
            return
        if exists:
            self.spark.sql(f"DROP TABLE {name}")
        self._register(table, staged.version, staged.columns)

    def amend(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to only the partitions that ``partition_as`` derives from ``affected_df``.

        Fails without modifying the table if any output row falls outside those partitions.
        """
        partitions = affected_df.selectExpr(
            f"collect_set({table.partition_as})"
        ).first()[0]
        if partitions:
            in_list = string_literals(partitions)
            existing_df = (
                self._stored(table)
                .filter(f"{table.partition_by[0]} IN ({in_list})")
                .drop(*table.partition_by)
            )
            partition_check = f"assert_true({table.partition_as} IN ({in_list}), 'A row left the amended partitions.') IS NULL"
            self.replace_partitions(
                table, transform(existing_df).filter(partition_check), partitions
            )

    def save[T](self, artifact: Table, write_fn: Callable[[str], T]) -> T:
        """Write a new version of an artifact, such as a model, and commit it only if ``write_fn`` succeeds."""
        folder = self._folder(artifact, max(self._versions(artifact), default=0) + 1)
        result = write_fn(f"{folder}/saved")
        storage.create_marker_file(self.spark, f"{folder}/_SUCCESS")
        return result

    def saved(self, artifact: Table) -> str | None:
        """Return the path of the latest version committed by ``save``, or None if there is none."""
        version = self._current_version(artifact)
        return f"{self._folder(artifact, version)}/saved" if version else None

    def superseded(self, table: Table) -> list[str]:
        """List the folders of old versions and replaced partitions, which only in-flight queries still need."""
        version = self._current_version(table)
        obsolete_paths, current_paths = [
            self._folder(table, v) for v in self._versions(table) if v < version
        ], {}
        for partitions in map(
            self._partitions_in,
            [self._folder(table, version), *self._replacements(table)],
        ):
            obsolete_paths += [
                current_paths[value] for value in partitions if value in current_paths
            ]
            current_paths |= partitions
        return obsolete_paths

    def create_view(self, name: str, query: str) -> str:
        """Create or replace a view over ``query`` in this namespace and return its qualified name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{name} AS {query}")
        return f"{self.name}.{name}"

    def _stored(self, table: Table) -> DataFrame:
        self.create(table)
        self.spark.catalog.refreshTable(self.sql_name(table))
        return self.spark.table(self.sql_name(table))

    def _insert(self, table: Table, rows: DataFrame, overwrite: bool) -> None:
        self.create(table, like=rows)
        name = self.sql_name(table)
        aligned_df = _with_partition_column(table, rows).selectExpr(
            *self.spark.table(name).columns
        )
        aligned_df.write.insertInto(name, overwrite=overwrite)

    def _register(self, table: Table, version: int, schema_ddl: str | None) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if schema_ddl and table.partition_by
            else ""
        )
        options = {"partitionOverwriteMode": "dynamic"} | table.parquet_options
        options_sql = ", ".join(
            f"{literal(name)} {literal(value)}" for name, value in options.items()
        )
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.sql_name(table)} {f"({schema_ddl})" if schema_ddl else ""}
            USING parquet OPTIONS ({options_sql}) {partition_clause}
            LOCATION {literal(self._folder(table, version))}
            COMMENT {literal(table.comment)} TBLPROPERTIES ('layer' = {literal(table.layer)})"""
        )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(self.sql_name(table))
            self._point_at_replacements(table)

    def _point_at_replacements(self, table: Table, latest_only: bool = False) -> None:
        self._opened.add(table.name)
        folders = self._replacements(table)
        name = self.sql_name(table)
        locations = {
            f"PARTITION ({table.partition_by[0]} = {literal(value)})": literal(path)
            for folder in (folders[-1:] if latest_only else folders)
            for value, path in self._partitions_in(folder).items()
        }
        if locations:
            partition_clauses = " ".join(
                f"{spec} LOCATION {path}" for spec, path in locations.items()
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")
        for spec, path in locations.items():
            self.spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {path}")

    def _replacement_prefix(self, table: Table) -> str:
        return (
            f"{self.location}/{table.name}/replacing-v{self._current_version(table)}/"
        )

    def _replacements(self, table: Table) -> list[str]:
        """List the folders committed by ``replace_partitions`` for the current version, oldest first."""
        prefix = self._replacement_prefix(table)
        return [
            f"{prefix}{number}"
            for number in storage.list_path_numbers(self.spark, prefix, "/_SUCCESS")
        ]

    def _partitions_in(self, folder: str) -> dict[str, str]:
        paths = storage.glob_paths(self.spark, f"{folder}/*=*")
        return {unquote(path.rpartition("=")[2]): path for path in paths}

    def _folder(self, table: Table, version: int | str) -> str:
        return f"{self.location}/{table.name}/v{version}"

    def _current_version(self, table: Table) -> int:
        return max(self._complete_versions(table), default=0)

    def _complete_versions(self, table: Table) -> list[int]:
        """List the committed versions, plus the initially empty version 0 if it exists."""
        return [
            *self._versions(table, "/_SUCCESS"),
            *({0} & set(self._versions(table))),
        ]

    def _versions(self, table: Table, marker: str = "") -> list[int]:
        """List the table's stored version numbers, optionally only those with a marker file."""
        return storage.list_path_numbers(self.spark, self._folder(table, ""), marker)


def _with_partition_column(table: Table, rows: DataFrame) -> DataFrame:
    return (
        rows.selectExpr("*", f"{table.partition_as} AS {table.partition_by[0]}")
        if table.partition_as
        else rows
    )
