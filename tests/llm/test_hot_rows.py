"""Data skew tests in which duplicates of a single hot row make up most of the table."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from convoqa.llm.jaccard_join import drop_near_duplicates
from convoqa.llm.line_dedup import remove_repeated_lines
from convoqa.llm.substring_dedup import remove_repeated_passages
from convoqa.llm.suffix_dedup import remove_repeated_bytes
from convoqa.session import store
from tests.llm.corpora import documents, generate_text

DELIVERIES, OTHERS = 4000, 40


@pytest.fixture(scope="module")
def redelivered(spark):
    rng = random.Random(1)
    hot_row, *other_rows = (
        (doc_id, generate_text(rng, 60, (" ", " ", "\n")))
        for doc_id in range(OTHERS + 1)
    )
    return store(
        documents(spark, [hot_row] * DELIVERIES + other_rows).repartition(8),
        "redelivered",
    )


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.mark.parametrize(
    "operator", [remove_repeated_lines, remove_repeated_passages, remove_repeated_bytes]
)
def test_hot_row_is_spread_across_tasks_and_not_deduplicated_against_itself(
    redelivered, operator
):
    rows = (
        operator(redelivered)
        .select("doc_id", "n_removed", spark_partition_id().alias("task"))
        .collect()
    )
    assert [row.n_removed for row in rows] == [0] * (DELIVERIES + OTHERS)
    assert len({row.task for row in rows if row.doc_id == 0}) >= 4


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_text_shuffle_is_reused_for_bucketing_and_span_removal(
    redelivered, operator, plan
):
    duplicate_df = redelivered.filter("doc_id = 1").selectExpr(
        "-doc_id AS doc_id", "text"
    )
    deduped_df = operator(store(redelivered.union(duplicate_df), "copied"))
    deduped_df.collect()
    assert (
        len(
            [
                node
                for node in plan(deduped_df).splitlines()
                if "ReusedExchange" in node and "text#" in node
            ]
        )
        == 1
    )
    assert (
        len(
            [
                node
                for node in plan(deduped_df).splitlines()
                if "FileScan" in node and "text#" in node
            ]
        )
        == 1
    )


def test_drop_near_duplicates_shuffles_hot_row_once_per_task(redelivered, plan):
    deduped_df = drop_near_duplicates(redelivered)
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(OTHERS + 1))
    pre_shuffle_plan = (
        plan(deduped_df).partition("FileScan")[0].rpartition("Exchange")[2]
    )
    assert "WindowGroupLimit" in pre_shuffle_plan
