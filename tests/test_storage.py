"""Tests for namespace table storage and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from convoqa.session import CHECKPOINT_SETTING, new_scratch_path, get_shared_folder
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import Table
from tests.building import values

NOTES = Table("notes", "For the tests", schema="id int, note string")
DAYS = Table(
    "days", "For the tests", schema="id int, day string", partition_by=("day",)
)
SCHEMALESS = Table("free", "For the tests")
TENS = Table(
    "tens",
    "For the tests",
    schema="id bigint",
    partition_by=("ten",),
    partition_as="string(id DIV 10)",
)


def test_append_matches_columns_by_name(spark, namespace):
    assert namespace.find(NOTES) is None
    namespace.append(NOTES, spark.sql("SELECT 'a' AS note, true AS unwanted, 1 AS id"))
    assert values(spark.table(namespace.sql_name(NOTES))) == [(1, "a")]


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, namespace):
    namespace.overwrite(SCHEMALESS, spark.range(3))
    metrics = namespace.overwrite(
        SCHEMALESS,
        namespace.read(SCHEMALESS).selectExpr("id * 2 AS doubled"),
        total="sum(doubled)",
    )
    assert (values(namespace.read(SCHEMALESS), "doubled"), metrics) == (
        [0, 2, 4],
        {"total": 6},
    )


def test_failed_overwrite_leaves_table_unchanged(spark, namespace):
    namespace.overwrite(SCHEMALESS, spark.range(2))
    with pytest.raises(SparkRuntimeException):
        namespace.overwrite(
            SCHEMALESS,
            spark.range(8).selectExpr("IF(id = 7, raise_error('lost'), id) AS id"),
        )
    reopened = Namespace(spark, namespace.location, f"{namespace.name}_reopened")
    assert (
        values(namespace.read(SCHEMALESS), "id")
        == values(reopened.read(SCHEMALESS), "id")
        == [0, 1]
    )


def test_partition_overwrite_is_dynamic_and_persists_after_reopen(spark, namespace):
    namespace.overwrite_partitions(
        DAYS, spark.sql("VALUES (1, '01'), (2, '02') AS t(id, day)")
    )
    namespace.overwrite_partitions(DAYS, spark.sql("VALUES (3, '02') AS t(id, day)"))
    reopened = Namespace(spark, namespace.location, f"{namespace.name}_reopened")
    assert values(reopened.find(DAYS)) == [(1, "01"), (3, "02")]


def test_overwrite_with_same_schema_preserves_table_properties(spark, namespace):
    namespace.overwrite(SCHEMALESS, spark.range(2))
    spark.sql(
        f"ALTER TABLE {namespace.sql_name(SCHEMALESS)} SET TBLPROPERTIES ('steward' = 'quality')"
    )
    namespace.overwrite(SCHEMALESS, spark.range(3))
    assert values(spark.table(namespace.sql_name(SCHEMALESS)), "id") == [0, 1, 2]
    assert values(
        spark.sql(f"SHOW TBLPROPERTIES {namespace.sql_name(SCHEMALESS)} ('steward')"),
        "value",
    ) == ["quality"]


def test_amend_can_empty_partition(spark, namespace):
    namespace.append(TENS, spark.range(9, 12))
    namespace.amend(TENS, spark.range(10, 11), lambda df: df.limit(0))
    assert values(namespace.read(TENS)) == [(9,)]


def test_amend_is_copy_on_write_and_persists_with_later_appends(
    spark, namespace, tmp_path
):
    namespace.append(TENS, spark.range(9, 12))
    files_before = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        namespace.amend(
            TENS, spark.range(10, 11), lambda df: df.selectExpr("id + 2 AS id")
        )
    namespace.append(TENS, spark.range(19, 21))

    reopened = Namespace(spark, namespace.location, f"{namespace.name}_reopened")
    assert (
        values(namespace.read(TENS), "id")
        == values(reopened.read(TENS), "id")
        == [9, 14, 15, 19, 20]
    )
    assert files_before < set(tmp_path.rglob("*.parquet"))
    superseded_paths = [
        folder.removeprefix(namespace.location) for folder in namespace.superseded(TENS)
    ]
    assert superseded_paths == ["/tens/v0/ten=1", "/tens/replacing-v0/1/ten=1"]


def test_amend_outside_target_partitions_raises_and_leaves_table_unchanged(
    spark, namespace
):
    namespace.append(TENS, spark.range(9, 12))
    with pytest.raises(SparkRuntimeException, match="left the amended"):
        namespace.amend(
            TENS, spark.range(10, 11), lambda df: df.selectExpr("id - 1 AS id")
        )
    reopened = Namespace(spark, namespace.location, f"{namespace.name}_reopened")
    assert (
        values(namespace.read(TENS), "id")
        == values(reopened.read(TENS), "id")
        == [9, 10, 11]
    )


def test_next_job_completes_interrupted_partition_swap(spark, namespace, monkeypatch):
    namespace.append(TENS, spark.range(8, 12))
    monkeypatch.setattr(
        namespace, "_point_at_replacements", lambda table, latest_only: None
    )
    namespace.amend(TENS, spark.range(9, 11), lambda df: df.filter("id % 2 = 0"))
    assert values(namespace.read(TENS), "id") == [8, 9, 10, 11]
    assert values(Namespace(spark, namespace.location).read(TENS), "id") == [8, 10]


def test_only_completed_saves_are_visible(namespace):
    def failing_write(folder):
        Path(folder.removeprefix("file:")).mkdir(parents=True)
        raise InterruptedError

    assert namespace.saved(SCHEMALESS) is None
    first_path = namespace.save(SCHEMALESS, str)
    with pytest.raises(InterruptedError):
        namespace.save(SCHEMALESS, failing_write)
    assert (
        namespace.saved(SCHEMALESS)
        == first_path
        != namespace.save(SCHEMALESS, str)
        == namespace.saved(SCHEMALESS)
    )


def test_overwrite_refuses_to_drop_table_it_does_not_own(spark, namespace):
    spark.range(2).write.saveAsTable(namespace.sql_name(SCHEMALESS))
    with pytest.raises(ValueError, match="would delete"):
        namespace.overwrite(SCHEMALESS, spark.range(5))
    assert values(namespace.read(SCHEMALESS), "id") == [0, 1]


def test_namespace_name_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="letters, digits"):
        Namespace(spark, tmp_path, "a; DROP DATABASE b")


def test_namespace_name_cannot_be_reused_for_different_location(
    spark, namespace, tmp_path
):
    with pytest.raises(ValueError, match="already"):
        Namespace(spark, tmp_path / "elsewhere", namespace.name)


def test_scratch_path_is_under_configured_checkpoint_folder(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)
