"""Named entity recognition for person names in utterances, including names missing from the name list.

A name list provides weak labels for the training lines, on which a hidden Markov model is trained.
Its features are word shape, prefix and suffix, the surrounding words and punctuation, and whether the
previous word is a name. The word itself is not a feature, so a name missing from the list is not
learned as an ordinary word. Training is a single aggregation over all lines, and tagging is a single
pass with Viterbi decoding.

The model only covers phrasings seen in training, so two rules supplement it. A capitalized word after
a title or an introduction is treated as listed, and a name detected anywhere in a text is masked
throughout that text. Predictions can also be aggregated across calls: a word that is usually tagged as
a name is added to the list, and is then masked even in calls with no contextual evidence for it.
"""

import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from convoqa.functions.expressions import (
    let,
    let_all,
    literal,
    string_literals,
    aliased_columns,
    record,
)
from convoqa.functions.masking import MASK, mask_identifiers
from convoqa.functions.text import (
    lower_or_empty,
    word_separators,
    words,
    split_words_preserving_case,
)
from convoqa.models.lexicon import Lexicon
from convoqa.operators.call_cues import IS_AGENT_LINE
from convoqa.operators.relational import with_columns_evaluated_once
from convoqa.operators.stitching import stitch_transcripts
from convoqa.session import materialize
from convoqa.sources.tables import CUES

# Feature hashing bounds the model size and keeps words from the training data out of the model.
NUM_FEATURE_BUCKETS = 2**20

# A word is treated as a name everywhere if it is tagged in at least this fraction of the distinct lines containing it.
NAME_FRACTION = 0.5

LINE_FEATURES_SCHEMA = "array<struct<features: array<int>, certain: array<int>>>"

# English titles, and the last two words of phrases that introduce a name.
TITLES = ("Mr", "Mrs", "Ms", "Mx", "Dr", "Prof")
INTRODUCTION_PHRASES = (
    "name is",
    "name s",
    "name was",
    "surname is",
    "am called",
    "m called",
)

_WORD_SHAPE = "CASE WHEN numeric[at] THEN 0 WHEN word = lowered[at] THEN 1 WHEN word = upper(word) THEN 2 ELSE 3 END"
_CAPITALISED_PATTERN = literal(r"\A\p{Lu}.*\p{Ll}")
_FEATURE_TEMPLATES = (
    f"{_WORD_SHAPE}, line_case, at = 0 OR right(marks[at], 1) IN ('.', '?', '!')",
    "substring(lowered[at], -3)",
    "left(lowered[at], 3)",
    "least(length(word), 12)",
    "context[at + 1], marks[at]",
    "context[at], context[at + 1], marks[at]",
    "context[at + 1], marks[at], marks[at + 1]",
    "marks[at + 1], context[at + 3]",
)

# The previous state: non-name, name or start of line. Counted in three extra buckets after the feature buckets.
_TRANSITION_FEATURE = f"{NUM_FEATURE_BUCKETS} + coalesce(int(get(sure, at - 1)), 2)"
_FORCED_LOG_ODDS = 1e6

# Transcripts are split around line breaks and after each turn's timestamp and speaker prefix.
_TURN_PREFIX = r"(?:\[[^\]\n]{0,40}\] )?\p{Lu}{1,20}: "
_LINE_START = literal(rf"(?=\n)|(?<=\n)|(?<=: )(?<=(?:\A|\n){_TURN_PREFIX})")
_TURN_PREFIX_PATTERN = literal(rf"\A{_TURN_PREFIX}\z")
_PLAIN_TURN_PREFIX_PATTERN = literal(r"\A(?:\[[A-Z0-9 :./+-]{0,40}\] )?[A-Z]{1,20}: \z")


@dataclass(frozen=True)
class NameTagger:
    """HMM name tagger. ``weights`` holds per-feature log odds for a name, and ``steps`` transition log probabilities."""

    names: DataFrame
    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def train(
        cls, df: DataFrame, text_col: str, cues_df: DataFrame, model_dir: str
    ) -> "NameTagger":
        """Train on distinct ``text_col`` values labelled by ``person`` cues, save to a new directory and load the model."""
        names_df = cues_df.filter("task = 'person'").select(*CUES.columns)
        names_df.write.parquet(f"{model_dir}/names")
        features_df = _with_word_features(
            df.select(text_col).distinct(), text_col, names_df
        )
        words_df = features_df.selectExpr(
            "sure", "posexplode(features) AS (at, of_word)"
        )
        observations_df = words_df.selectExpr(
            "sure[at] AS is_name",
            f"explode(array_append(of_word, {_TRANSITION_FEATURE})) AS counter",
        )
        count_cols = aliased_columns(
            names="count_if(is_name)", others="count_if(NOT is_name)"
        )
        observations_df.groupBy("counter").agg(*count_cols).write.parquet(
            f"{model_dir}/counts"
        )
        return cls.load(df.sparkSession, model_dir)

    @classmethod
    def train_and_extend(
        cls, df: DataFrame, text_col: str, cues_df: DataFrame, model_dir: str
    ) -> "NameTagger":
        """Like ``train``, but also extend the name list with the names that ``discover`` finds in the same lines."""
        discovered_df = materialize(
            cls.train(df, text_col, cues_df, model_dir).discover(df, text_col)
        )
        _names_to_cues(discovered_df, "discovered").write.parquet(
            f"{model_dir}/names", mode="append"
        )
        return cls.load(df.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NameTagger":
        counts_table = spark.read.parquet(f"{model_dir}/counts").toArrow()
        counts = np.zeros((NUM_FEATURE_BUCKETS + 3, 2))
        counts[counts_table["counter"].to_numpy()] = np.column_stack(
            [counts_table["others"], counts_table["names"]]
        )
        transition_counts = counts[NUM_FEATURE_BUCKETS:] + 1
        # Smooth each feature with one pseudocount, split by the class priors, so that unseen features have zero weight.
        smoothed = np.log1p(
            counts[:NUM_FEATURE_BUCKETS]
            * transition_counts.sum()
            / transition_counts.sum(axis=0)
        )
        weights = (smoothed[:, 1] - smoothed[:, 0]).astype(np.float32)
        return cls(
            spark.read.parquet(f"{model_dir}/names"),
            weights,
            np.log(transition_counts / transition_counts.sum(axis=1, keepdims=True)),
        )

    def mask(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``masked_text`` and ``masked_words`` to each line. Listed names are always masked; null stays null."""
        masked_cols = aliased_columns(
            masked_text=_rebuild_masked_text(text_col, "gaps", "written", "found"),
            masked_words="filter(written, word -> array_contains(found, word))",
        )
        return self._tagged(df, text_col).select(*df.columns, *masked_cols)

    def discover(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return each unlisted ``name`` in lowercase, with its counts of distinct ``lines`` and ``tagged`` lines.

        Words that are usually not names, such as "will", are excluded. Duplicate lines count only once.
        """
        unlisted_words = f"transform(filter(written, (word, at) -> NOT listed[at]), word -> {lower_or_empty('word')})"
        tagged_words = f"transform(found, word -> {lower_or_empty('word')})"
        prediction = record(name="word", is_tagged="array_contains(tagged, word)")
        predictions = let(
            "tagged",
            tagged_words,
            f"transform(array_distinct({unlisted_words}), word -> {prediction})",
        )
        words_df = self._tagged(df.select(text_col).distinct(), text_col).selectExpr(
            f"inline({predictions})"
        )
        counts_df = words_df.groupBy("name").agg(
            *aliased_columns(lines="count(*)", tagged="count_if(is_tagged)")
        )
        return counts_df.filter(f"tagged >= {NAME_FRACTION} * lines")

    def without_names(self, text: str, line_features_col: str) -> str:
        """Build an expression that masks the names in ``text``, given a column of its ``extract_line_features`` output.

        Spark cannot pass the feature expression directly to a Python UDF because it contains nested lambdas.
        """
        tokens = split_words_preserving_case(text)
        return _rebuild_masked_text(
            line_features_col,
            word_separators(text),
            tokens,
            _tagged_names(tokens, f"{self._decoder}({line_features_col})"),
        )

    def redact(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        """Add the column ``into``, containing ``text_col`` with identifiers and names masked."""
        annotated_df = Lexicon(self.names, "person").with_hits(df, text_col)
        annotated_df = with_columns_evaluated_once(
            annotated_df,
            plain=mask_identifiers(text_col),
            lines=extract_line_features("plain", "hits"),
        )
        return annotated_df.withColumn(
            into, expr(self.without_names("plain", "lines"))
        ).drop("hits", "plain", "lines")

    def masked_transcripts(self, lines_df: DataFrame) -> DataFrame:
        """Return stitched transcripts with names and identifiers masked, for external reviewers."""
        return self.redact(
            stitch_transcripts(lines_df), "full_transcript", into="full_transcript"
        )

    def _tagged(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the name lookup, feature and tag columns, plus ``found``, the distinct words tagged as names."""
        line_features = record(
            features="flatten(features)", certain="cast(sure AS array<int>)"
        )
        tagged_df = with_columns_evaluated_once(
            _with_word_features(df, text_col, self.names),
            tags=f"{self._decoder}(array({line_features}))",
        )
        return with_columns_evaluated_once(
            tagged_df, found=_tagged_names("written", "tags")
        )

    @cached_property
    def _decoder(self) -> str:
        """The name of a SQL UDF that maps line ``features`` to word tags. A ``certain`` value of 1 or -1 forces a tag."""
        spark = self.names.sparkSession
        log_transitions = self.steps
        udf_name = f"name_tags_{uuid.uuid4().hex}"
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def decode(texts: pa.Array) -> pa.Array:
            features, forced_tags = texts.flatten().flatten()
            log_odds = (
                broadcast_weights.value[features.flatten().to_numpy()]
                .reshape(-1, len(_FEATURE_TEMPLATES))
                .sum(axis=1, dtype=float)
            )
            lengths = (
                list_array.value_lengths().fill_null(0).to_numpy()
                for list_array in (forced_tags, texts)
            )
            line_offsets, text_offsets = (
                np.append(0, sizes.cumsum()) for sizes in lengths
            )
            tags = viterbi_decode(
                log_odds + _FORCED_LOG_ODDS * forced_tags.flatten().to_numpy(),
                line_offsets,
                log_transitions,
            )
            return pa.ListArray.from_arrays(line_offsets[text_offsets], tags)

        spark.udf.register(udf_name, arrow_udf(decode, "array<boolean>"))
        return udf_name


def viterbi_decode(
    log_odds: np.ndarray, offsets: np.ndarray, log_transitions: np.ndarray
) -> np.ndarray:
    """Run Viterbi decoding, vectorized across concatenated lines. ``log_odds`` holds each word's log odds for a name."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths)]
    active_counts = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    best_scores = np.column_stack([np.zeros_like(log_odds), log_odds])
    backpointers = np.zeros((len(log_odds), 2), bool)
    for position, num_active in enumerate(active_counts):
        indices = starts[:num_active] + position
        path_scores = (
            best_scores[indices - 1, :, None] + log_transitions[:2]
            if position
            else log_transitions[None, 2:]
        )
        best_scores[indices] += path_scores.max(axis=1)
        backpointers[indices] = path_scores.argmax(axis=1)
    tags = best_scores[:, 1] > best_scores[:, 0]
    for position in range(len(active_counts) - 1, 0, -1):
        indices = starts[: active_counts[position]] + position
        tags[indices - 1] = backpointers[indices, tags[indices].astype(int)]
    return tags


def extract_line_features(text: str, hits: str) -> str:
    """Extract the tagger's features for each line of ``text``, given its name list ``hits``; null for null text.

    Existing masks and transcript timestamps and speaker labels are marked as non-names.
    """
    is_markup = (
        f"line RLIKE {_TURN_PREFIX_PATTERN} OR word = {literal(MASK.strip('[]'))}"
    )
    forced_tags = (
        f"zip_with(written, sure, (word, is_sure) -> IF(is_sure, 1, -int({is_markup})))"
    )
    line_features = let_all(
        _name_lookup_exprs("line") | _feature_exprs("line"),
        record(features="flatten(features)", certain=forced_tags),
    )
    # The introduction rule needs a lowercase letter, so the name list alone tags such a prefix, regardless of features.
    prefix_features = record(
        features=f"array_repeat(0, {len(_FEATURE_TEMPLATES)} * size(certain))",
        certain="certain",
    )
    lookup_tags = (
        f"transform({words('line')}, word -> IF(array_contains(known, word), 1, -1))"
    )
    line_features = f"IF(line RLIKE {_PLAIN_TURN_PREFIX_PATTERN}, {let('certain', lookup_tags, prefix_features)}, {line_features})"
    return let(
        "known",
        _known_names(hits),
        f"transform(array_remove(split({text}, {_LINE_START}), '\\n'), line -> {line_features})",
    )


def build_agent_name_cues(lines_df: DataFrame) -> DataFrame:
    """Build ``person`` cues from the agent names in the export, for training when no name list is available."""
    agents_df = lines_df.filter(IS_AGENT_LINE).select("participant").distinct()
    return _names_to_cues(
        agents_df.selectExpr(f"explode({words('participant')}) AS name").distinct(),
        "agent",
    )


def _names_to_cues(names_df: DataFrame, label: str) -> DataFrame:
    return names_df.select(
        *aliased_columns(
            cue_id="xxhash64(name)",
            task="'person'",
            cue_label=literal(label),
            phrase="name",
        )
    )


def with_listed_name_flags(
    df: DataFrame, text_col: str, names_df: DataFrame
) -> DataFrame:
    """Add ``written``, the case-preserved words of ``text_col``, and ``listed``, whether each is a ``person`` cue."""
    hits_df = Lexicon(names_df, "person").with_hits(df, text_col)
    return with_columns_evaluated_once(
        hits_df, known=_known_names("hits"), **_name_lookup_exprs(text_col)
    ).drop("hits")


def evaluate_masking(
    masked_df: DataFrame, text_col: str, names_df: DataFrame, unlisted_condition: str
) -> DataFrame:
    """Return one row: ``recall`` on names whose ``word`` meets ``unlisted_condition``, and ``precision`` on all names."""
    is_name = f"array_contains(known, {lower_or_empty('word')})"

    def count_matching(word_array: str, condition: str) -> str:
        return f"sum(size(filter({word_array}, word -> {condition})))"

    is_unlisted_name = f"{is_name} AND {unlisted_condition}"
    metrics = aliased_columns(
        recall=f"try_divide({count_matching('masked_words', is_unlisted_name)}, {count_matching('written', is_unlisted_name)})",
        precision=f"try_divide({count_matching('masked_words', is_name)}, sum(size(masked_words)))",
    )
    return with_listed_name_flags(masked_df, text_col, names_df).agg(*metrics)


def _with_word_features(df: DataFrame, text_col: str, names_df: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        with_listed_name_flags(df, text_col, names_df), **_feature_exprs(text_col)
    )


def _known_names(hits: str) -> str:
    return f"array_distinct(transform({hits}, hit -> {lower_or_empty('hit.phrase')}))"


def _name_lookup_exprs(line: str) -> dict[str, str]:
    return {
        "written": split_words_preserving_case(f"coalesce({line}, '')"),
        "listed": f"transform(written, word -> array_contains(known, {lower_or_empty('word')}))",
    }


def _feature_exprs(line: str) -> dict[str, str]:
    """Build separators (``gaps``), weak labels (``sure``) and ``features`` for the words from ``_name_lookup_exprs``."""
    after_title = f"get(written, at - 1) IN ({string_literals(TITLES)}) AND marks[at] IN ('', '.')"
    previous_bigram = "lower(get(written, at - 2) || ' ' || get(written, at - 1))"
    after_introduction = f"marks[at] = '' AND {previous_bigram} IN ({string_literals(INTRODUCTION_PHRASES)})"
    is_introduced = (
        f"word RLIKE {_CAPITALISED_PATTERN} AND ({after_title} OR {after_introduction})"
    )
    is_second_name = f"get(introduced, at - 1) AND gaps[at] IN (' ', '-') AND word RLIKE {_CAPITALISED_PATTERN}"
    normalized_word = (
        "IF(numeric[at], regexp_replace(lowered[at], '[0-9]+', '0'), lowered[at])"
    )
    context_words = (
        f"transform(written, (word, at) -> IF(sure[at], '<name>', {normalized_word}))"
    )
    hashed_features = (
        f"int(pmod(xxhash64({index}, {template}), {NUM_FEATURE_BUCKETS}))"
        for index, template in enumerate(_FEATURE_TEMPLATES)
    )
    return {
        "gaps": word_separators(f"coalesce({line}, '')"),
        "marks": "transform(gaps, gap -> trim(gap))",
        "lowered": "transform(written, word -> lower(word))",
        "numeric": "transform(written, word -> word RLIKE '[0-9]')",
        "introduced": f"transform(written, (word, at) -> ({is_introduced}) IS TRUE)",
        "sure": f"transform(written, (word, at) -> listed[at] OR introduced[at] OR ({is_second_name}) IS TRUE)",
        "line_case": f"CASE {line} WHEN lower({line}) THEN 0 WHEN upper({line}) THEN 1 ELSE 2 END",
        "context": f"concat(array('<start>', '<start>'), {context_words}, array('<end>'))",
        "features": f"transform(written, (word, at) -> array({', '.join(hashed_features)}))",
    }


def _tagged_names(tokens: str, tags: str) -> str:
    """Return the distinct words that are tagged as names."""
    return f"array_distinct(array_remove(zip_with({tokens}, {tags}, (word, is_name) -> IF(is_name, word, '')), ''))"


def _rebuild_masked_text(
    source: str, separators: str, tokens: str, detected_names: str
) -> str:
    masked_tokens = f"transform({tokens}, word -> IF(array_contains(found_names, word), {literal(MASK)}, word))"
    segments = f"zip_with({separators}, {let('found_names', detected_names, masked_tokens)}, (gap, word) -> concat_ws('', gap, word))"
    return f"IF({source} IS NULL, NULL, array_join({segments}, ''))"
