"""Extractive summarization by sentence centrality, computed per row entirely in the JVM."""

from convoqa.functions.expressions import let, let_all, literal, record
from convoqa.functions.masking import MASK
from convoqa.functions.text import split_sentences, truncate_words, word_counts, words

# Only this many of the text's most frequent long words form edges in the sentence graph, keeping the cost linear.
LINKING_WORDS = 64


def extract_key_sentences(text: str, topical_phrases: str, max_words: int | str) -> str:
    """Extract the most representative sentences of ``text``, in original order and truncated to ``max_words``.

    Sentences containing a phrase from the ``topical_phrases`` array rank first, followed by those sharing
    the most long words with other sentences. The top sentence is always selected. Each later one must
    meet either condition, fit the word limit and consist mostly of words not yet in the summary.
    """
    is_keyword = f"length(word) > 4 AND word NOT RLIKE '[0-9]' AND word != {literal(MASK.strip('[]').lower())}"
    parsed_sentence = record(
        place="place",
        text="sentence",
        said="said",
        weighty=f"filter(array_distinct(said), word -> {is_keyword})",
        is_topical="exists(sought, wording -> contains(concat_ws(' ', '', said, ''), wording))",
    )
    link_count = "aggregate(linking, 0L, (total, link) -> total + IF(array_contains(each.weighty, link.word), link.to, 0))"
    scored_sentence = record(
        is_topical="each.is_topical",
        degree=f"{link_count} / sqrt(greatest(size(each.said), 1))",
        richness="size(each.weighty)",
        earliness="-each.place",
        sentence="each",
    )
    keyword_links = f"transform({word_counts('flatten(parsed.weighty)')}, each -> struct(each.uses - 1 AS to, each.word))"
    selected_words = "flatten(chosen.said)"
    should_select = f"""(next.is_topical OR next.degree > 0) AND size({selected_words}) + size(next.sentence.said) <= {max_words}
        AND 2 * size(array_except(next.sentence.said, {selected_words})) > size(array_distinct(next.sentence.said))"""
    bindings = {
        "sought": f"transform(array_distinct({topical_phrases}), phrase -> concat_ws(' ', '', {words('phrase')}, ''))",
        "parsed": f"transform({split_sentences(text)}, (sentence, place) -> {let('said', words('sentence'), parsed_sentence)})",
        "linking": f"slice(sort_array(filter({keyword_links}, link -> link.to > 0), false), 1, {LINKING_WORDS})",
        "ranked": f"sort_array(transform(parsed, each -> {scored_sentence}), false)",
        "taken": f"""aggregate(ranked, slice(ranked.sentence, 1, 1),
            (chosen, next) -> IF({should_select}, array_append(chosen, next.sentence), chosen))""",
    }
    return truncate_words(
        let_all(bindings, "array_join(sort_array(taken).text, ' ')"), max_words
    )
