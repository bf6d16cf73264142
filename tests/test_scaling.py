"""Tests for query plan scalability: scan pruning, shuffle volume and data skew."""

import random
import re
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from convoqa.learning.name_tagger import extract_line_features
from convoqa.models.backends import ReplayBackend
from convoqa.models.rubric import Rubric
from convoqa.operators import (
    agreement,
    call_cues,
    questions,
    recordings,
    relational,
    reports,
    stitching,
)
from convoqa.operators.relational import (
    latest_per_key,
    filter_by_keys,
    add_global_row_number,
    skew_join,
)
from convoqa.operators.search import rank_matches, latest_assessments
from convoqa.operators.summaries import summarize_calls
from convoqa.plans import audio_flow, inference
from convoqa.plans.inference import CachingBackend
from convoqa.session import get_shared_folder, repartition_for_compute
from convoqa.sources.folder import DataFolder
from convoqa.sources.namespace import Namespace
from convoqa.sources.revisions import UpsertTableChain
from convoqa.sources.tables import (
    BRONZE,
    CLOSED_CALLS,
    GOLD,
    INTERACTIONS,
    LINES,
    RECORDINGS,
    REQUESTS,
    SCORECARD,
)
from convoqa.streaming.calls import score_finished_calls
from tests.building import make_df, make_recording, values
from tests.fakes import make_fixed_reply_backend


@pytest.fixture
def plan(capsys, configure):
    """Return a function that gets a DataFrame's physical plan, with automatic broadcast joins disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, configure, plan):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    latest_df = latest_per_key(
        spark.range(30_000).selectExpr("id DIV 2 AS key", "id AS version"),
        ["key"],
        ["version"],
    )
    joined_df = skew_join(facts_df, latest_df, "key", "left")

    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize(
    ("max_keys", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_filter_by_keys_broadcasts_only_within_key_limit(
    spark, as_if_large, plan, monkeypatch, max_keys, join
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", max_keys)
    matched_df = filter_by_keys(
        spark.range(100), spark.range(50).selectExpr("id % 3 AS id")
    )
    assert join in plan(matched_df)
    assert values(matched_df, "id") == [0, 1, 2]


@pytest.fixture
def scanned_rows(configure):
    """Return a function that executes a DataFrame and counts the rows it scanned from Parquet."""
    configure({"spark.sql.adaptive.enabled": "false"})

    def count_scanned_rows(df):
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = [
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if "parquet" in leaf.nodeName()
        ]
        return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)

    return count_scanned_rows


@pytest.mark.parametrize("write", [Namespace.overwrite, Namespace.append])
def test_small_key_lookup_scans_only_matching_files(
    spark, as_if_large, namespace, scanned_rows, write
):
    calls_df = spark.range(8000, numPartitions=8).selectExpr(
        "md5(string(id)) AS interaction_id"
    )
    write(namespace, LINES, calls_df.to(make_df(spark, LINES).schema))
    matched_df = filter_by_keys(
        namespace.read(LINES),
        spark.range(20).selectExpr("md5(string(id)) AS interaction_id"),
    )
    assert scanned_rows(matched_df) == 1000
    assert matched_df.count() == 20


@pytest.mark.parametrize("listed_keys", [10, 1], ids=["listed", "too many to list"])
@pytest.mark.parametrize(
    "wanted",
    [[], [None], ["", "it's", "${a}\\", "absent", None]],
    ids=["none", "null", "odd"],
)
def test_filter_by_keys_result_is_independent_of_key_list_limit(
    spark, as_if_large, monkeypatch, listed_keys, wanted
):
    monkeypatch.setattr(relational, "MAX_LISTED_KEYS", listed_keys)
    stored = [None, "", "${a}\\", "it's", "it's", "other"]
    df, keys_df = (
        spark.createDataFrame(pa.table({"key": pa.array(keys, pa.string())}))
        for keys in (stored, wanted)
    )
    matched = [key for key in stored if key is not None and key in wanted]
    assert values(filter_by_keys(df, keys_df), "key") == matched
    assert values(filter_by_keys(df, keys_df, "left_anti"), "key") == [
        key for key in stored if key not in matched
    ]


def test_global_row_number_distributes_ties_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(4000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id, 2000) AS value"
    )
    numbered_df = add_global_row_number(df, ["value"])

    assert values(numbered_df) == list(enumerate(values(df, "value"), 1))
    assert (
        numbered_df.filter("value = 2000")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_only_small_deterministic_inputs_are_repartitioned(spark):
    def is_repartitioned(df):
        return repartition_for_compute(df) is not df

    assert is_repartitioned(spark.range(100_000))
    assert not is_repartitioned(spark.range(10**12))
    assert not is_repartitioned(spark.range(100_000).selectExpr("rand()"))


def test_stitching_typical_calls_shuffles_once_without_global_sort(odd, plan):
    physical_plan = plan(stitching.stitch_transcripts(odd.read(LINES)))
    assert "rangepartitioning" not in physical_plan
    assert physical_plan.count("Exchange") == physical_plan.count("FileScan") == 1


def test_conversation_sizes_prunes_text_column(odd, plan):
    assert "transcribed_text" not in plan(
        stitching.conversation_sizes(odd.read(LINES), odd.read(INTERACTIONS))
    )


def test_manifest_and_file_lookup_prune_audio_column(odd, plan):
    assert "file_content" not in plan(recordings.manifest(odd.read(RECORDINGS)))
    assert "file_content" not in plan(
        recordings.find_audio_files(odd.read(REQUESTS), odd.read(RECORDINGS))
    )


def test_all_criteria_are_averaged_in_one_scan(odd, plan):
    assert (
        plan(reports.coaching_opportunities(odd.read(SCORECARD))).count("FileScan") == 1
    )


def test_offline_scoring_shuffles_only_counts_and_uses_no_python_udfs(
    odd, rubrics, cues, plan
):
    physical_plan = plan(
        call_cues.score_rubric(
            odd.read(LINES), Rubric.load(rubrics, "transcript"), cues
        )
    )
    assert physical_plan.count("Exchange") == 1
    assert not re.search("Python|collect_list|SortAggregate", physical_plan)


def test_calibration_sample_applies_group_limit_before_shuffle(odd, plan):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan(agreement.calibration_sample(odd.read(SCORECARD))),
    )


def test_saved_filters_use_equi_join(odd, plan):
    assert not re.search(
        "NestedLoop|Cartesian",
        plan(questions.filter_calls(odd.read(GOLD), odd.read(REQUESTS))),
    )


@pytest.fixture
def shuffled_bytes(spark, configure):
    """Return a function that gets the total shuffle bytes written since the test started."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline_bytes = get_total_shuffle_write()
    return lambda: get_total_shuffle_write() - baseline_bytes


@pytest.fixture
def noise(spark, tmp_path):
    """Return four Parquet-backed synthetic recordings, each 1 MiB of incompressible random bytes."""
    rows = [
        make_recording(f"{i}.wav", random.Random(i).randbytes(2**20)) for i in range(4)
    ]
    make_df(spark, RECORDINGS, rows).write.parquet(str(tmp_path / "noise"))
    return spark.read.parquet(str(tmp_path / "noise"))


@pytest.mark.parametrize("listed_files", [10, 1], ids=["few files", "many files"])
@pytest.mark.parametrize("stored", [False, True], ids=["bare", "stored"])
def test_transcription_does_not_shuffle_audio(
    spark, namespace, noise, shuffled_bytes, monkeypatch, stored, listed_files
):
    monkeypatch.setattr(recordings, "MAX_LISTED_FILES", listed_files)
    backend = make_fixed_reply_backend(spark, {"speech": "Only noise here"})
    audio_flow.ingest_call_metadata(namespace, noise)
    added_df = audio_flow.transcribe_pending(
        namespace, CachingBackend(backend, namespace) if stored else backend, noise
    )
    assert added_df.count() == 4
    assert 0 < shuffled_bytes() < 2**19


def test_base64_encoding_does_not_shuffle_audio(spark, noise, shuffled_bytes):
    paths_df = make_df(
        spark,
        BRONZE,
        [{"file_path": path} for path in ("/audio/1.wav", "/audio/gone.wav")],
    )
    assert values(
        recordings.audio_base64(paths_df, noise), "length(audio_base64) DIV 1000000"
    ) == [None, 1]
    assert 0 < shuffled_bytes() < 2**19


def test_search_joins_on_filters_and_words_and_ranks_before_shuffle(odd, plan):
    physical_plan = plan(
        rank_matches(latest_assessments(odd.read(GOLD)), odd.read(REQUESTS), 5)
    )
    assert re.search(r"BroadcastHashJoin \[filters#\d+, word#\d+\]", physical_plan)
    assert (
        re.search("WindowGroupLimit.*Partial", physical_plan)
        and physical_plan.count("Exchange hashpartitioning") == 2
    )


def test_summarization_shuffles_lines_but_not_passages_or_words(
    spark, sample_dir, cues, shuffled_bytes
):
    lines_df = DataFolder(spark, sample_dir).read(LINES)
    summarize_calls(lines_df, cues).collect()
    assert (
        shuffled_bytes()
        < 3 * lines_df.selectExpr("sum(octet_length(transcribed_text))").first()[0]
    )


def test_request_batch_too_large_to_broadcast_is_sent_once(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 4)
    monkeypatch.setattr(inference, "FEW_REQUESTS", 4, raising=False)
    # The replies are synthetic. The first attempt fails for six of the twelve subjects.
    reply_log_df = spark.range(24).selectExpr(
        "id AS reply_id",
        "string(id % 12) AS subject_id",
        "'task' AS task",
        "id AS replied_at",
        "IF(id < 6, '', string(id)) AS reply",
        "string(NULL) AS error_code",
    )
    batch_sizes = []

    class CountingBackend(ReplayBackend):
        def send(self, requests):
            batch_sizes.append(requests.count())
            return super().send(requests)

    requests_df = reply_log_df.selectExpr(
        "subject_id", "task", "'' AS instructions", "'' AS content"
    )
    expected = [(n, 2, str(n + 12)) if n < 6 else (n, 1, str(n)) for n in range(12)]
    for count in (12, 8):
        results_df = inference.run_inference(
            namespace,
            requests_df.filter(f"subject_id < {count}"),
            CountingBackend(reply_log_df),
        )
        assert (
            values(results_df, "int(subject_id)", "attempts", "reply")
            == expected[:count]
        )
    assert batch_sizes == [12, 6]


def test_upsert_compresses_staged_text(spark, namespace):
    def get_scratch_bytes():
        return sum(
            path.stat().st_size
            for path in Path(get_shared_folder(spark)).rglob("*")
            if path.is_file()
        )

    # The transcripts are synthetic and total 10 MB.
    calls_df = spark.range(500).selectExpr(
        "string(id) AS interaction_id", "repeat(md5(string(id)), 625) full_transcript"
    )
    table_chain = UpsertTableChain(namespace, CLOSED_CALLS, "interaction_id")
    baseline_bytes = get_scratch_bytes()
    assert table_chain.upsert(calls_df.to(make_df(spark, CLOSED_CALLS).schema)) == 500
    assert get_scratch_bytes() - baseline_bytes < 10**6
    assert values(table_chain.read(CLOSED_CALLS), *calls_df.columns) == values(calls_df)


def test_scoring_large_batch_broadcasts_hashes_instead_of_ids(
    spark, odd, rubrics, namespace, monkeypatch, capsys
):
    monkeypatch.setattr(relational, "MAX_LISTED_KEYS", 1)
    original_write = namespace.overwrite_partitions
    monkeypatch.setattr(
        namespace,
        "overwrite_partitions",
        lambda table, df: (df.explain(), original_write(table, df)),
    )
    backend = make_fixed_reply_backend(spark, {"scorecard": "{}"})
    rubric = Rubric.load(rubrics, "transcript")
    assert score_finished_calls(
        namespace, odd.stream(INTERACTIONS), odd.read(LINES), rubric, backend
    ).count()
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", capsys.readouterr().out)) == {
        "wanted_hash"
    }


def test_turn_prefix_words_are_labeled_by_name_list_only(spark):
    # The transcript is synthetic.
    texts_df = spark.createDataFrame(
        [("[10:05] INTERNAL: Hello there\nADA: Bye",)], "text string"
    )
    lines = texts_df.selectExpr(
        extract_line_features("text", "array(named_struct('phrase', 'Ada'))")
    ).first()[0]
    actual = [(line.certain, any(line.features)) for line in lines]
    assert actual == [([-1, -1, -1], False), ([0, 0], True), ([1], False), ([0], True)]
