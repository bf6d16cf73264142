"""Definitions of the tables that the jobs read and write."""

from dataclasses import dataclass, replace

from convoqa.functions.times import utc_month
from convoqa.vocabulary import (
    AUDIO_CRITERIA,
    CALIBRATED_CRITERIA,
    TRANSCRIPT_CRITERIA,
    score_columns,
)

# Compresses transcripts much better than the default codec.
TEXT_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Table:
    """A table's name, description and storage layout. If ``schema`` is omitted, it is inferred from the data written.

    ``partition_as`` is an expression that derives the single partition column, which is hidden from readers.
    The ``looked_up_by`` column gets Bloom filters, since min/max statistics cannot prune row groups on random IDs.
    """

    name: str
    comment: str
    layer: str = "gold"
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    partition_as: str | None = None
    looked_up_by: str | None = None
    compression: str | None = None

    @property
    def parquet_options(self) -> dict[str, str]:
        """The Parquet writer options for this table."""
        options = {"compression": self.compression} if self.compression else {}
        if self.looked_up_by is None:
            return options
        return options | {
            f"parquet.bloom.filter.enabled#{self.looked_up_by}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }

    @property
    def column_types(self) -> dict[str, str]:
        """The declared SQL type of each column, in column order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.column_types)


def _score_columns_ddl(criteria: tuple[str, ...], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{name} int" for name in score_columns(criteria))


# Configuration and analyst requests.

RUBRIC = Table(
    "qa_rubric",
    "The weighted criteria that calls are scored against",
    "config",
    """rubric_id bigint, rubric_set string, category string, criterion string,
    score_1_desc string, score_3_desc string, score_5_desc string, weight double""",
)
CUES = Table(
    "cue_phrases",
    "Phrases that the offline text operators listen for",
    "config",
    "cue_id bigint, task string, cue_label string, phrase string",
)
REQUESTS = Table(
    "analyst_requests",
    "Saved speaker look-ups, searches and filters",
    "config",
    """request_id bigint, kind string, request_text string, queue_type string, sentiment string,
    requires_human_review boolean""",
)
SUMMARY_PHRASES = Table(
    "summary_phrases",
    "Wording that a summary may use although the call does not, always or given some evidence",
    "config",
    "phrase_id bigint, phrase string, evidence string",
)

# Transcript pipeline.

LINES = Table(
    "transcripts_raw",
    "One row per spoken line, as the phone system exports it",
    "bronze",
    """interaction_id string, conversation_id string, line_num bigint, participant string,
    participant_type string, transcribed_text string, date_time string, transcript_start_time string,
    transcript_end_time string, transcript_duration string, direction string, interaction_type string,
    internal_participants string, external_participants string""",
    looked_up_by="interaction_id",
)
INTERACTIONS = Table(
    "interactions_raw",
    "One row per call, as the phone system exports it",
    "bronze",
    """conversation_id string, users string, queue string, duration bigint, skills string,
    languages string, wrap_up string, division string, start_date string, end_date string,
    direction string, remote string, dnis string, first_queue string, wrap_up_notes string,
    disconnect_type string, abandoned string, transferred string, voicemail string, flagged string,
    authenticated string, mos double, total_queue bigint, total_alert bigint, total_talk bigint,
    total_hold bigint, total_acw bigint, total_handle bigint, transfers bigint, survey_score bigint""",
)
VALIDATED_LINES = Table(
    "checked_utterances",
    "Every exported line, filed as valid or as rejected with a reason",
    "silver",
    partition_by=("outcome",),
)
DELIVERED_LINES = Table(
    "delivered_utterances",
    "The lines of every delivery so far, kept for re-stitching",
    "bronze",
    """interaction_id string, direction string, transcript_duration string, transcript_start_time string,
    transcript_end_time string, line_num bigint, participant_type string, transcribed_text string,
    date_time string, call_date string, call_month string, delivery string""",
    partition_by=("call_month", "delivery"),
    looked_up_by="interaction_id",
)
STITCHED_CALLS = Table(
    "stitched_calls",
    "One transcript per call, kept current delivery by delivery",
    "silver",
    """interaction_id string, direction string, transcript_duration string, transcript_start_time string,
    transcript_end_time string, full_transcript string, num_utterances bigint, call_date string""",
    partition_by=("call_date",),
)
CONVERSATIONS = Table(
    "silver_conversations",
    "One transcript per call, with the call's metadata",
    "silver",
)
SCORECARD = Table(
    "gold_scorecard",
    "One row per scored conversation",
    "gold",
    f"""interaction_id string, agent_name string, queue string, direction string, division string,
    call_duration_seconds int, num_utterances bigint, sentiment string, call_category string,
    disposition string, protocol_adherence string, {_score_columns_ddl(TRANSCRIPT_CRITERIA)},
    overall_qa_score double, greeting_adherence double, closing_adherence double, coaching_notes string,
    requires_human_review boolean, call_summary string, redacted_transcript string,
    full_transcript string, evaluated_at timestamp""",
    looked_up_by="interaction_id",
)

# Score evaluation and calibration.

REVIEWS = Table(
    "human_reviews",
    "Supervisors' gradings of scored calls",
    "bronze",
    f"""review_id bigint, interaction_id string, reviewer_id bigint, reviewer_status string,
    human_overall_score double, {_score_columns_ddl(CALIBRATED_CRITERIA, "human_")}, reviewed_at timestamp""",
)
REVIEW_AUDIT_TRAIL = Table(
    "review_audit_trail",
    "Every uploaded review, whatever its status",
    "bronze",
    f"{REVIEWS.schema}, delivery string",
    partition_by=("delivery",),
)
GOLDEN_SET = Table(
    "golden_scores",
    "Each call's latest approved grading",
    "gold",
    f"""interaction_id string, review_id bigint, reviewer_id bigint, human_overall_score double,
    {_score_columns_ddl(CALIBRATED_CRITERIA, "human_")}, reviewed_at timestamp""",
)
SUMMARY_DRAFTS = Table(
    "summary_drafts",
    "Summaries that models have proposed for scored calls",
    "bronze",
    "draft_id bigint, interaction_id string, model_name string, draft_text string, written_at timestamp",
)
JUDGE_TRIALS = Table(
    "judge_trials",
    "One row per attempt of the judge to grade a call under some version of its instructions",
    "bronze",
    "trial_id bigint, interaction_id string, prompt_version int, replied_at timestamp, reply string, error_code string",
)
REVIEW_DECISIONS = Table(
    "review_decisions",
    "Every approved grading of a scored call, with its reviewer and time",
    "gold",
    "interaction_id string, review_id bigint, reviewer_id bigint, human_overall_score double, reviewed_at timestamp",
)
FINAL_SCORES = Table(
    "final_scores", "Each call's score after review, beside the model's"
)
JUDGED_CALLS = Table("judge_scores", "Each call's score beside the judge's")
METRICS = Table(
    "eval_quality_metrics", "One row per calibration run, with its gate verdict"
)
REVIEW_QUEUE = Table("review_queue", "Calls on which scorer and judge disagree")
VERDICTS = Table(
    "scorer_verdicts", "Each call's verdict and rationale under every scorer"
)
SUMMARY_VERDICTS = Table(
    "summary_verdicts",
    "Whether each summary keeps to its call, with the evidence for each claim",
)
JUDGE_CALIBRATION = Table(
    "judge_calibration",
    "What each judge's verdicts are worth on the supervisors' scale",
    "gold",
    "model_name string, judge_score int, pairs bigint, mean_human_score double, calibrated_score double",
)
JUDGE_PROMPTS = Table(
    "judge_prompt_versions",
    "Each version of the judge's instructions and its accuracy",
    "gold",
    """version int, revised_at timestamp, golden_calls bigint, corrections bigint, compared bigint, accuracy double,
    previous_accuracy double, quality_gate string, instructions string, graded_by string""",
)
JUDGE_PROMPT_VERDICTS = Table(
    "judge_prompt_verdicts",
    "The golden set as graded under each version of the instructions, and under the one before",
    "gold",
    "interaction_id string, human_score int, previous_score int, judge_score int, version int",
    partition_by=("version",),
)

# Audio pipeline.

RECORDINGS = Table(
    "recordings",
    "The files in the audio folder",
    "bronze",
    "source_path string, modified_time timestamp, file_size_bytes bigint, file_content binary",
)
COMPLETE_RECORDINGS = replace(
    RECORDINGS, name="spoken_recordings", comment="Recordings whose audio is complete"
)
AUDIO_FILES = Table(
    "bronze_audio_files",
    "One row per audio file that has arrived",
    "bronze",
    "filename string, file_path string, file_size_bytes bigint, modified_time timestamp, ingested_at timestamp",
)
RECORDING_MANIFEST = Table(
    "recording_manifest", "The WAV files that the published functions list", "bronze"
)
SPEAKER_RECORDINGS = Table(
    "speaker_recordings",
    "Each speaker's newest file, for the published functions",
    "bronze",
)
BRONZE = Table(
    "bronze_call_metadata",
    "One row per registered recording",
    "bronze",
    """call_id string, filename string, file_path string, agent_id string, queue_type string,
    call_duration_seconds int, call_timestamp timestamp, file_size_bytes bigint, ingested_at timestamp""",
    partition_by=("ingest_month",),
    partition_as=utc_month("ingested_at"),
)
UNREADABLE_FILES = Table(
    "unreadable_recordings",
    "Files whose header gave no duration, which are not read again unless they change",
    "bronze",
    "file_path string, modified_time timestamp",
)
SILVER = Table(
    "silver_transcriptions",
    "One row per transcribed recording",
    "silver",
    """call_id string, filename string, file_path string, agent_id string, transcription string,
    word_count int, call_duration_seconds int, transcribed_at timestamp""",
    looked_up_by="file_path",
)
TRANSCRIPTION_LOG = Table(
    "transcription_attempts",
    "The outcome of every attempt to transcribe a file",
    "silver",
    "file_path string, filename string, run_number int, outcome string, attempt int, attempted_at timestamp",
)
GOLD = Table(
    "gold_enriched_calls",
    "One row per assessment of a recording",
    "gold",
    f"""filename string, file_path string, call_id string, agent_id string, queue_type string,
    transcription string, overall_qa_score double, {_score_columns_ddl(AUDIO_CRITERIA)}, sentiment string,
    sentiment_confidence double, topics string, call_category string, compliance_flags string,
    coaching_notes string, requires_human_review boolean, evaluated_at timestamp""",
    looked_up_by="file_path",
)
SEARCH_INDEX = Table(
    "call_search_index",
    "One embedding per assessed recording",
    "gold",
    """file_path string, filename string, agent_id string, queue_type string, sentiment string,
    sentiment_confidence double, topics string, call_category string, overall_qa_score double,
    coaching_notes string, requires_human_review boolean, embedding array<float>, text_hash string,
    row_hash string, evaluated_at timestamp""",
    partition_by=("evaluation_month",),
    partition_as=utc_month("evaluated_at"),
)
SEARCH_CELLS = Table(
    "call_search_cells",
    "The embeddings of the search index, filed by their nearest centroid",
)
RECALL_QUERIES = replace(
    REQUESTS,
    name="typical_searches",
    comment="The requests on which recall is measured",
)
CALL_TOPICS = Table(
    "call_topics",
    "The learned topics of each transcribed recording",
    "gold",
    "file_path string, topic_rank int, topic string, weight double, is_intent boolean",
    looked_up_by="file_path",
)
TOPICS = Table("topics", "Each learned topic with its number of recordings")
CHECK_LOG = Table(
    "check_results",
    "Every result of every data check",
    "gold",
    "suite string, check_name string, status string, detail string, checked_at timestamp",
)

# Models.

REPLY_LOG = Table(
    "model_replies",
    "One row per attempt to get an answer from a hosted model",
    "bronze",
    """reply_id bigint, subject_id string, task string, model_name string, replied_at timestamp,
    reply string, error_code string""",
)
REPLY_CACHE = Table(
    "stored_replies",
    "The reply or error of every request sent, so that no answer is paid for twice",
    "bronze",
    """subject_id string, task string, request_hash bigint, reply string, error_code string,
    attempt int""",
    partition_by=("attempt",),
)
NAME_MODEL = Table("name_tagger", "The tagger that finds people's names", "config")
WORD_MODEL = Table(
    "word_vectors", "The word vectors by which wordings are compared", "config"
)
TOPIC_MODEL = Table(
    "topic_model", "The topics that recordings are sorted into", "config"
)
EMBEDDINGS = Table(
    "embeddings",
    "Vectors made by an embedding model",
    "gold",
    "vec_id bigint, embedding array<float>, label int",
)

# Streaming.

LINE_TIMES = Table(
    "line_times",
    "When each streamed line was spoken",
    "bronze",
    "interaction_id string, line_num bigint, spoken_second bigint, batch_id bigint",
    partition_by=("batch_id",),
)
CALL_SESSIONS = Table(
    "call_sessions",
    "One row per stretch of talk between silences, filed under the batch that first brought its call",
    "silver",
    """interaction_id string, session_start timestamp, session_end timestamp, line_count bigint,
    first_line bigint, last_line bigint, first_batch bigint""",
    partition_by=("first_batch",),
)
CALL_EVENTS = Table(
    "call_events",
    "Every streamed line and metadata row, and every silence that followed a line, by the batch that brought it",
    "bronze",
    """kind string, interaction_id string, direction string, transcript_duration string, transcript_start_time string,
    transcript_end_time string, line_num bigint, participant_type string, transcribed_text string, date_time string,
    spoken_second bigint, users string, queue string, duration bigint, skills string, languages string,
    wrap_up string, division string, batch_id bigint""",
    partition_by=("batch_id",),
    looked_up_by="interaction_id",
    compression=TEXT_COMPRESSION,
)
LINE_EVENTS = replace(
    CALL_EVENTS,
    name="line_events",
    comment="Every streamed line, and every silence after one",
)
CLOSED_CALLS = Table(
    "closed_calls",
    "One transcript per call, written when the call is over",
    "silver",
    """interaction_id string, direction string, transcript_duration string, transcript_start_time string,
    transcript_end_time string, full_transcript string, num_utterances bigint""",
)
LIVE_CONVERSATIONS = Table(
    "live_conversations",
    "One transcript per closed call, with the call's metadata",
    "silver",
    f"""{CLOSED_CALLS.schema}, agent_name string, queue string, call_duration_seconds bigint, skills string,
    language string, wrap_up string, division string, conversation_id string""",
)
LIVE_SCORECARD = Table(
    "live_scorecard",
    "One row per scored conversation, with the judge's verdict",
    "gold",
    f"{SCORECARD.schema}, qa_score double, judge_score int, review_priority string, transcript_preview string",
)
LIVE_REVIEW_QUEUE = Table(
    "live_review_queue",
    "Closed calls on which scorer and judge disagree",
    "gold",
    """interaction_id string, qa_score double, judge_score int, disagreement double, review_priority string,
    transcript_preview string""",
)
STREAMED_SCORES = Table(
    "streamed_scorecard", "Calls scored as they finish", partition_by=("batch_id",)
)
PENDING_CALLS = Table(
    "waiting_calls",
    "Streamed metadata rows that have no score yet, for want of lines or of a model's reply",
    "bronze",
    """conversation_id string, users string, queue string, duration bigint, skills string, languages string,
    wrap_up string, division string, batch_id bigint""",
    partition_by=("batch_id",),
)
EXPORT_OBSERVATIONS = Table(
    "export_sightings",
    "Which export showed which calls in each batch and, without a side, which calls had waited too long",
    "bronze",
    "interaction_id string, side string, seen_second bigint, batch_id bigint",
    partition_by=("batch_id",),
    looked_up_by="interaction_id",
)
EXPORT_GAPS = Table(
    "export_gaps",
    "One alert per call whose lines or metadata did not come in time",
    schema="interaction_id string, missing string",
    looked_up_by="interaction_id",
)
MONITOR_VERDICTS = Table(
    "monitor_verdicts", "Checks on the judge's outputs", partition_by=("batch_id",)
)
AGREEMENT_COUNTS = Table(
    "agreement_tallies",
    "What each batch adds to the day's counts",
    partition_by=("batch_id",),
)
AGREEMENT_ALERTS = Table(
    "agreement_alerts", "Each judge model's agreement with the scores, day by day"
)
COMPLIANCE_ALERTS = Table(
    "compliance_alerts", "One alert per call and violation", partition_by=("batch_id",)
)
