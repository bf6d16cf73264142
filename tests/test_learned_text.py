"""Tests for the name tagger, word vectors and topic model, with metrics computed independently of the library.

All names and dialogue in this module are synthetic.
"""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from convoqa.functions.masking import MASK
from convoqa.learning.name_tagger import (
    NameTagger,
    build_agent_name_cues,
    viterbi_decode,
)
from convoqa.learning.topics import TopicModel
from convoqa.learning.word_vectors import WordVectors
from convoqa.operators.scoring import enrich_conversations
from convoqa.queries import learning, offline
from convoqa.sources.folder import DataFolder
from convoqa.sources.tables import CUES, LINES, SCORECARD, SILVER
from tests.building import evaluate_expression, make_df, line, values
from tests.vectors import has_phrase, words


def cue_phrases(data, condition):
    return values(data.read(CUES).filter(condition), "phrase")


@given(st.lists(st.integers(0, 6), min_size=1, max_size=4), st.integers(0, 2**32))
def test_viterbi_decode_matches_brute_force(lengths, seed):
    rng = np.random.default_rng(seed)
    offsets = np.cumsum([0, *lengths])
    log_odds = rng.normal(size=offsets[-1])
    transitions = rng.normal(size=(3, 2))

    def brute_force_decode(line_odds):
        def log_likelihood(tags):
            return line_odds @ tags + sum(
                transitions[pair] for pair in itertools.pairwise([2, *tags])
            )

        return max(itertools.product((0, 1), repeat=len(line_odds)), key=log_likelihood)

    expected = [
        tag
        for line_odds in np.split(log_odds, offsets[1:-1])
        for tag in brute_force_decode(line_odds)
    ]
    assert viterbi_decode(log_odds, offsets, transitions).tolist() == expected


def test_masks_held_out_names_and_preserves_other_text(spark, sample_dir, caplog):
    data = DataFolder(spark, sample_dir)
    names = set(map(str.lower, cue_phrases(data, "task = 'person'")))
    held_out_names = {
        name for name in names if hashlib.md5(name.encode()).hexdigest()[0] in "0123"
    }
    texts = defaultdict(list)
    masked_by_text = {}
    counts = Counter()
    for call_id, line_num, text in values(
        data.read(LINES), "interaction_id", "line_num", "transcribed_text"
    ):
        texts[call_id, line_num].append(text)
    with caplog.at_level("INFO", "convoqa"):
        rows = learning.learn_name_masking(spark, sample_dir).collect()

    for call_id, line_num, held_out, masked, mask_count in rows:
        masked_tokens = regex.split(
            rf"({regex.escape(MASK)}|[\p{{L}}\p{{N}}]+)", masked or ""
        )
        for text in texts[call_id, line_num]:
            pairs = list(
                itertools.zip_longest(
                    regex.split(r"([\p{L}\p{N}]+)", text or ""), masked_tokens
                )
            )
            if (text is None) == (masked is None) and all(
                after in (before, MASK) for before, after in pairs
            ):
                break
        else:
            pytest.fail(f"No line became {masked!r}")
        texts[call_id, line_num].remove(text)
        assert (held_out, mask_count) == (
            bool(held_out_names & set(words(text))),
            masked_tokens.count(MASK),
        )
        assert masked_by_text.setdefault(text, masked) == masked
        counts.update(
            (word.lower() in names, word.lower() in held_out_names, after == MASK)
            for word, after in pairs[1::2]
        )

    assert not any(texts.values()) and not counts[True, False, False]
    assert counts[True, True, True] > 9 * counts[True, True, False]
    assert counts[True, True, True] > 9 * counts[False, False, True]
    assert (
        f"names is {counts[True, True, True] / (counts[True, True, True] + counts[True, True, False])}"
        in caplog.text
    )


def test_tagger_trained_on_agent_names_masks_caller_names(spark, sample_dir, tmp_path):
    data = DataFolder(spark, sample_dir)
    lines = data.read(LINES)
    agent_cues = build_agent_name_cues(data.read(LINES))
    caller_names = set(map(str.lower, cue_phrases(data, "task = 'person'"))) - set(
        values(agent_cues, "phrase")
    )
    masked_df = NameTagger.train(
        lines, "transcribed_text", agent_cues, str(tmp_path / "model")
    ).masked_transcripts(lines)
    before = words(" ".join(filter(None, values(lines, "transcribed_text"))))
    after = words(" ".join(values(masked_df, "full_transcript")))
    assert sum(word in caller_names for word in after) < 0.1 * sum(
        word in caller_names for word in before
    )


def test_discovers_caller_names_from_agent_names(spark, sample_dir, empty_dir):
    data = DataFolder(spark, sample_dir)
    vocabulary = set(
        words(" ".join(filter(None, values(data.read(LINES), "transcribed_text"))))
    )
    names = set(map(str.lower, cue_phrases(data, "task = 'person'"))) & vocabulary
    caller_names = names - set(
        values(build_agent_name_cues(data.read(LINES)), "phrase")
    )
    discovered = set(values(learning.discover_names(spark, sample_dir), "name"))
    assert len(discovered & caller_names) >= 0.9 * max(
        len(caller_names), len(discovered)
    ), (discovered ^ caller_names)
    assert learning.discover_names(spark, empty_dir).collect() == []


def test_extended_tagger_masks_discovered_names_across_calls_except_common_words(
    spark, sample_dir, tmp_path
):
    data = DataFolder(spark, sample_dir)
    mention = "The refund for the quillon account will come."
    extra_texts = [
        "My name is Quillon.",
        *["My name is Will."] * 500,
        "It will come.",
        "That will do.",
        None,
    ]
    lines = (
        data.read(LINES)
        .selectExpr("transcribed_text AS text")
        .union(spark.createDataFrame(extra_texts, "string"))
    )
    NameTagger.train_and_extend(lines, "text", data.read(CUES), str(tmp_path / "model"))
    tagger = NameTagger.load(spark, str(tmp_path / "model"))
    masked_df = tagger.mask(spark.createDataFrame([(mention,)], "text string"), "text")
    assert values(masked_df, "masked_text") == [mention.replace("quillon", MASK)]


@pytest.fixture(scope="module")
def sample_tagger(spark, sample_dir, tmp_path_factory):
    data = DataFolder(spark, sample_dir)
    model_dir = tmp_path_factory.mktemp("tagger") / "model"
    return NameTagger.train(
        data.read(LINES), "transcribed_text", data.read(CUES), str(model_dir)
    )


def test_masks_introduced_names_in_unseen_phrasings(spark, sample_tagger):
    expected = {
        "Hello, my name is Quillon.": f"Hello, my name is {MASK}.",
        "My name's Éowyn Brathwick and I need help": f"My name's {MASK} {MASK} and I need help",
        "It is for Dr. Ozanne-Thrale, not for Mrs Yelland.": f"It is for Dr. {MASK}-{MASK}, not for Mrs {MASK}.",
        "My name is on the bill.": "My name is on the bill.",
        "I know what my name is. Please check the order.": "I know what my name is. Please check the order.",
    }
    masked_df = sample_tagger.mask(
        spark.createDataFrame([(text,) for text in expected], "text string"), "text"
    )
    assert dict(values(masked_df, "text", "masked_text")) == expected


def test_redact_masks_all_mentions_of_detected_name_within_same_call_only(
    spark, sample_tagger
):
    mention = "CUSTOMER: The refund for the Quillon account is late."
    transcript = f"{mention}\nCUSTOMER: My name is Quillon."
    calls = spark.createDataFrame(
        [(1, transcript), (2, mention)], "id int, text string"
    )
    (_, with_intro), (_, without_intro) = values(
        sample_tagger.redact(calls, "text", "redacted"), "id", "redacted"
    )
    assert with_intro == transcript.replace("Quillon", MASK)
    assert without_intro == mention


def test_paraphrased_greetings_outscore_lines_with_equal_word_overlap(
    spark, sample_dir
):
    data = DataFolder(spark, sample_dir)
    (script,) = cue_phrases(data, "task = 'script' AND cue_label = 'greeting'")
    greetings = cue_phrases(data, "task = 'rubric' AND cue_label = 'greeting'")
    script_cues = [
        cue for cue in cue_phrases(data, "task = 'rubric'") if has_phrase(script, cue)
    ]
    result = learning.learn_script_similarity(spark, sample_dir).checkpoint()
    scores = defaultdict(lambda: ([], []))
    for text, score in set(values(result, "transcribed_text", "greeting_similarity")):
        if not any(has_phrase(text, cue) for cue in script_cues):
            is_paraphrase = any(has_phrase(text, cue) for cue in greetings)
            scores[len({*words(text)} & {*words(script)})][is_paraphrase].append(score)

    wins = np.concatenate(
        [
            np.greater.outer(paraphrases, others).ravel()
            for others, paraphrases in scores.values()
        ]
    )
    assert wins.mean() >= 0.97
    adherence_df = offline.script_adherence(spark, sample_dir).join(
        result, "interaction_id", "left_semi"
    )
    for section in ("greeting", "closing"):
        section_lines = values(
            result.filter(f"is_{section}"), "interaction_id", "transcribed_text"
        )
        assert section_lines == values(
            adherence_df, "interaction_id", f"actual_{section}"
        )


def test_saved_word_vectors_score_arbitrary_text_and_script_adherence(spark, tmp_path):
    templates = {
        "{} and welcome to our desk": ("hello", "howdy"),
        "the {} is too high this month": ("bill", "invoice"),
    }
    lines = [
        line("call", 1, "internal", text.format(word))
        for text, synonyms in templates.items()
        for word in synonyms
    ]
    WordVectors.train(
        make_df(spark, LINES, lines), "transcribed_text", str(tmp_path / "model")
    )
    similarity = WordVectors(spark, str(tmp_path / "model")).similarity

    texts = ["HELLO!", "howdy", "invoice", "?", None]
    scores = evaluate_expression(
        spark,
        f"array({similarity('x', repr('hello'))}, {similarity(repr('hello'), 'x')})",
        texts,
    )
    assert np.round(scores, 3).tolist() == [[1, 1], [1, 1], [0, 0], [0, 0], [0, 0]]
    same, different = evaluate_expression(
        spark, similarity("x", "'unheard words'"), ["Unheard, words", "strange sounds"]
    )
    assert same == 1 and different < 0.5

    scripts = make_df(
        spark, CUES, [{"task": "script", "cue_label": "greeting", "phrase": "Hello"}]
    )
    calls = make_df(
        spark, SCORECARD, [{"full_transcript": "INTERNAL: Howdy\nINTERNAL: Bill"}]
    ).select("full_transcript")
    enriched_df = enrich_conversations(calls, scripts, similarity=similarity)
    assert values(enriched_df, "greeting_adherence", "closing_adherence") == [(1, 0)]


def test_topic_model_recovers_synthetic_topics_and_names_them_by_collocations(
    spark, tmp_path
):
    prefixes = ("kite", "moss", "tuba", "yarn")
    topic_phrases = [
        [f"{prefix}{a} {prefix}{b}" for a, b in ("ab", "cd", "ef", "gh")]
        for prefix in prefixes
    ]
    rng = random.Random(0)
    noise_words = [
        "".join(letters) for letters in itertools.product("pqrstuvw", repeat=2)
    ]
    texts = [
        " ".join(
            f"{phrase} {' '.join(rng.choices(noise_words, k=10))}"
            for phrase in rng.sample(topic_phrases[n % 4], 2)
        )
        for n in range(400)
    ]
    df = make_df(
        spark,
        SILVER,
        [{"transcription": text, "word_count": n % 4} for n, text in enumerate(texts)],
    )
    model = TopicModel.train(df, "transcription", str(tmp_path / "model"), topics=4)
    intents = set(
        values(
            model.assign(df, "transcription").filter("is_intent"), "word_count", "topic"
        )
    )

    assert len(intents) == 4 and all(
        set(name.split(", ")) < set(topic_phrases[label]) for label, name in intents
    )
    retrained = TopicModel.train(
        df.repartition(5), "transcription", str(tmp_path / "again"), topics=4
    )
    assert retrained.names == model.names


@pytest.mark.parametrize(
    "query", [learning.learn_name_masking, learning.learn_script_similarity]
)
def test_edge_case_lines_produce_non_negative_results(spark, odd_dir, query):
    rows = query(spark, odd_dir).collect()
    assert rows and all(row[-1] >= 0 for row in rows)


@pytest.mark.parametrize(
    "query",
    [
        learning.learn_name_masking,
        learning.learn_script_similarity,
        learning.discover_topics,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
