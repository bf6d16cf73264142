"""Train the name tagger, word vectors and topic model on call text, and save them for the flows to load.

Once a namespace has a name tagger and word vectors, the batch and live transcript flows use them for
redaction and script adherence. Once it has a topic model, the audio flow assigns topics to new transcripts.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from convoqa.functions.text import Similarity, word_overlap
from convoqa.learning.name_tagger import NameTagger, build_agent_name_cues
from convoqa.learning.topics import TopicModel, summarize_topics
from convoqa.learning.word_vectors import WordVectors
from convoqa.operators.recordings import filter_unprocessed
from convoqa.operators.relational import filter_by_keys
from convoqa.operators.transcription import current_transcriptions
from convoqa.session import materialize, repartition_for_compute
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    CALL_TOPICS,
    NAME_MODEL,
    TOPIC_MODEL,
    TOPICS,
    WORD_MODEL,
)


class LineModels(NamedTuple):
    """Models that ``scoring.build_scorecard`` uses for script similarity and name detection."""

    similarity: Similarity
    tagger: NameTagger | None


def train_name_tagger(
    namespace: Namespace, lines: DataFrame, cues: DataFrame
) -> NameTagger:
    """Train and save the name tagger on the ``person`` cues, falling back to the agent names in the export.

    Additional names that it detects in the lines are added to its name list.
    """
    name_cues = (
        build_agent_name_cues(lines)
        if cues.filter("task = 'person'").isEmpty()
        else cues
    )
    return namespace.save(
        NAME_MODEL,
        partial(NameTagger.train_and_extend, lines, "transcribed_text", name_cues),
    )


def train_word_vectors(namespace: Namespace, lines: DataFrame) -> WordVectors:
    """Train and save the word vectors."""
    return namespace.save(
        WORD_MODEL,
        lambda model_dir: WordVectors.train(lines, "transcribed_text", model_dir),
    )


def load_line_models(namespace: Namespace) -> LineModels:
    """Load the saved models, defaulting to word overlap and no tagger where a model has not been trained."""
    vectors_dir = namespace.saved(WORD_MODEL)
    tagger_dir = namespace.saved(NAME_MODEL)
    return LineModels(
        (
            WordVectors(namespace.spark, vectors_dir).similarity
            if vectors_dir
            else word_overlap
        ),
        NameTagger.load(namespace.spark, tagger_dir) if tagger_dir else None,
    )


def train_topic_model(namespace: Namespace, silver: DataFrame) -> DataFrame:
    """Train a topic model on all transcripts, overwrite the stored topics, and return each file's assignment."""
    transcripts = materialize(
        repartition_for_compute(current_transcriptions(silver), "file_path")
    )

    # Reassign topics inside the save, so the model is committed only after all stale assignments are replaced.
    def train_and_assign(model_dir: str) -> None:
        namespace.overwrite(
            CALL_TOPICS,
            _assign_topics(
                TopicModel.train(transcripts, "transcription", model_dir), transcripts
            ),
        )

    namespace.save(TOPIC_MODEL, train_and_assign)
    return _refresh_topic_counts(namespace)


def load_topic_model(namespace: Namespace) -> TopicModel | None:
    model_dir = namespace.saved(TOPIC_MODEL)
    return TopicModel.load(namespace.spark, model_dir) if model_dir else None


def assign_new_topics(namespace: Namespace, silver: DataFrame) -> None:
    """Assign topics to files that have none, using the saved model if any. Only those files' text is needed."""
    model = load_topic_model(namespace)
    if model is not None:
        pending = filter_unprocessed(
            silver.select("file_path"), namespace.read(CALL_TOPICS)
        )
        namespace.append(
            CALL_TOPICS,
            _assign_topics(
                model, current_transcriptions(filter_by_keys(silver, pending))
            ),
        )
        _refresh_topic_counts(namespace)


def _assign_topics(model: TopicModel, transcripts: DataFrame) -> DataFrame:
    return model.assign(transcripts, "transcription").select(*CALL_TOPICS.columns)


def _refresh_topic_counts(namespace: Namespace) -> DataFrame:
    namespace.overwrite(TOPICS, summarize_topics(namespace.read(CALL_TOPICS)))
    return namespace.read(CALL_TOPICS)
