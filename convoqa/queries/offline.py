"""Rule-based queries that evaluate call text without calling a model."""

from pyspark.sql import DataFrame, SparkSession

from convoqa import sql_functions
from convoqa.functions.expressions import string_literals
from convoqa.functions.masking import IDENTIFIER_PATTERNS
from convoqa.models.lexicon import Lexicon
from convoqa.models.offline import CueBackend
from convoqa.operators import call_cues, coaching, summaries, text_cues, transcription
from convoqa.plans.transcript_flow import run_transcript_flow
from convoqa.queries.inputs import QueryInputs
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import CUES, LINES, RUBRIC, SCORECARD, SILVER


def grade_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transcript flow end to end with the cue phrase backend as both scorer and judge."""
    inputs = QueryInputs(spark, data_dir)
    backend = CueBackend(inputs.read(CUES), inputs.read(RUBRIC))
    return run_transcript_flow(
        inputs, Namespace.scratch(spark), scorer=backend, judge=backend
    )


def score_rubric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each exported call against the ten-criterion rubric using the agent's lines."""
    inputs = QueryInputs(spark, data_dir)
    return call_cues.score_rubric(
        inputs.read_spread(LINES), inputs.rubric("transcript"), inputs.read(CUES)
    )


def call_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment label and confidence for each exported call."""
    inputs = QueryInputs(spark, data_dir)
    return call_cues.call_sentiment(inputs.read_spread(LINES), inputs.read(CUES))


def classify_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each exported call by business category, disposition and protocol adherence."""
    inputs = QueryInputs(spark, data_dir)
    return call_cues.classify_calls(inputs.read_spread(LINES), inputs.read(CUES))


def guideline_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each exported call against the safety, empathy and frustration handling guidelines."""
    inputs = QueryInputs(spark, data_dir)
    return call_cues.judge_guidelines(inputs.read_spread(LINES), inputs.read(CUES))


def script_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each call's first and last agent lines against the greeting and closing scripts."""
    inputs = QueryInputs(spark, data_dir)
    return call_cues.script_adherence(inputs.read(LINES), inputs.read(CUES))


def summarize_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each exported call in at most twenty words."""
    inputs = QueryInputs(spark, data_dir)
    return summaries.summarize_calls(inputs.read_spread(LINES), inputs.read(CUES))


def summarize_without_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a twenty-word extractive summary of each call, using word weights computed from the calls alone."""
    lines_df = QueryInputs(spark, data_dir).read_spread(LINES)
    summaries_df = summaries.summarize_calls(
        lines_df, None, weights=summaries.compute_word_weights(lines_df)
    )
    return summaries_df.select("interaction_id", "call_summary")


def write_coaching_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an assessment and specific advice for each exported call, quoting the agent and the rubric."""
    inputs = QueryInputs(spark, data_dir)
    return coaching.coaching_notes(
        inputs.read_spread(LINES), inputs.rubric("transcript"), inputs.read(CUES)
    )


def sentiment_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment of each transcript line using the analyst-facing SQL function."""
    inputs = QueryInputs(spark, data_dir)
    sql_functions.register(
        spark, [sql_functions.build_sentiment_skill(inputs.read(CUES))]
    )
    return spark.sql(
        """SELECT interaction_id, line_num, mood.sentiment, mood.confidence,
            array_join(mood.emotional_indicators, ',') AS emotional_indicators
        FROM (SELECT interaction_id, line_num, ai_skill_sentiment_analysis(transcribed_text) AS mood FROM {lines})""",
        lines=inputs.read_spread(LINES),
    )


def assess_rubric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transcribed recording against the five-criterion rubric using the scoring SQL function."""
    inputs = QueryInputs(spark, data_dir)
    sql_functions.register(
        spark,
        [sql_functions.build_scoring_skill(inputs.read(CUES), inputs.rubric("audio"))],
    )
    assessed_df = inputs.read_spread(SILVER).selectExpr(
        "*", "ai_skill_qa_scorer(transcription) AS result"
    )
    return assessed_df.selectExpr("call_id", "file_path", "result.*").selectExpr(
        "* EXCEPT (compliance_flags, requires_human_review)",
        "array_join(compliance_flags, ',') AS compliance_flags",
        "requires_human_review",
    )


def annotate_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcribed recording's sentiment, topic and masked summary using the SQL text functions."""
    inputs = QueryInputs(spark, data_dir)
    sql_functions.register(
        spark,
        sql_functions.build_text_functions(inputs.read(CUES), inputs.rubric("audio")),
    )
    topics = Lexicon(inputs.read(CUES), "topic").labels("topic")
    pii_types = ("person", *IDENTIFIER_PATTERNS)
    return inputs.read_spread(SILVER).selectExpr(
        "call_id",
        "file_path",
        "ai_analyze_sentiment(transcription) AS sentiment",
        f"ai_classify(transcription, array({string_literals(topics)})) AS topic",
        f"ai_summarize(ai_mask(transcription, array({string_literals(pii_types)}))) AS summary",
    )


def extract_topics_and_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank up to five topics per transcribed recording, treating the top one as the caller's intent."""
    inputs = QueryInputs(spark, data_dir)
    transcriptions_df = transcription.current_transcriptions(inputs.read(SILVER))
    return text_cues.rank_topics(
        transcriptions_df, "transcription", inputs.read(CUES)
    ).drop("transcription")


def mask_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact names, addresses and identifying numbers from each scored transcript so it can be shared."""
    inputs = QueryInputs(spark, data_dir)
    person_lexicon = Lexicon(inputs.read(CUES), "person")
    redacted_df = text_cues.with_redaction(
        inputs.read_spread(SCORECARD), "full_transcript", person_lexicon
    )
    return redacted_df.select(
        "interaction_id", "evaluated_at", "redacted_transcript", "masks"
    )


def empathy_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scored call's empathy score against the empathy signals in its transcript."""
    inputs = QueryInputs(spark, data_dir)
    return text_cues.empathy_detection(inputs.read_spread(SCORECARD), inputs.read(CUES))


def frustration_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag calls that scored highly despite clear signs of caller frustration."""
    inputs = QueryInputs(spark, data_dir)
    return text_cues.frustration_detection(
        inputs.read_spread(SCORECARD), inputs.read(CUES)
    )
