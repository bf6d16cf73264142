import hashlib
import math
import re
from collections import Counter

import pytest

from convoqa.llm.fingerprints import (
    SUBSET_SAMPLING_RATES,
    build_lexicon,
    estimate_jaccard,
    with_fingerprints,
)
from tests.building import values
from tests.llm.brute_force import scrambled, word_code
from tests.llm.corpora import index_by_doc_id, documents, generate_overlapping_texts


def test_fingerprint_depends_only_on_term_set_within_idf_range(spark):
    texts = {
        1: "The cat sat. Typo",
        2: "sat, SAT: cat",
        3: "the dog sat",
        4: "the dog",
        5: "the one",
        6: "the other",
    }
    docs_df = documents(spark, texts)
    lexicon = build_lexicon(docs_df, (math.log(1.9), math.log(3.1)))
    fingerprints = [
        row.fingerprint
        for _, row in sorted(
            index_by_doc_id(with_fingerprints(docs_df, lexicon)).items()
        )
    ]
    assert lexicon.terms.count() == len(["cat", "dog", "sat"])
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 5


def test_broadcast_and_joined_lexicons_give_same_fingerprints(spark):
    docs_df = documents(spark, generate_overlapping_texts(1))
    broadcast_lexicon, joined_lexicon = (
        build_lexicon(docs_df, (1, 4), max_broadcast_terms=limit)
        for limit in (10**6, 0)
    )
    assert broadcast_lexicon.local is not None and joined_lexicon.local is None
    assert values(with_fingerprints(docs_df, joined_lexicon)) == values(
        with_fingerprints(docs_df, broadcast_lexicon)
    )


@pytest.mark.parametrize("size", [30, 300, 3000])
def test_estimate_jaccard_approximates_term_set_similarity(spark, size):
    def build_terms_sql(start: str) -> str:
        return f"array_join(transform(sequence({start}, {start} + {size - 1}), n -> concat(id, 'x', n)), ' ')"

    pairs_df = spark.range(160).selectExpr(
        "id % 4 AS thirds", f"{build_terms_sql('0')} AS text", "id"
    )
    pairs_df = pairs_df.selectExpr(
        "*", f"{build_terms_sql(f'thirds * {size // 3}')} AS shifted"
    )
    lexicon = build_lexicon(
        pairs_df.selectExpr("concat_ws(' ', text, shifted) AS text")
    )
    fingerprints_df = with_fingerprints(
        with_fingerprints(pairs_df, lexicon), lexicon, "shifted", into="other"
    )
    means_df = (
        fingerprints_df.select(
            "thirds", estimate_jaccard("fingerprint", "other").alias("alike")
        )
        .groupBy("thirds")
        .avg("alike")
    )
    assert [mean for _, mean in values(means_df)] == pytest.approx(
        [1, 0.5, 0.2, 0], abs=0.25 if size > 1000 else 0.06
    )


def test_long_text_is_not_truncated(spark):
    docs_df = documents(
        spark, {1: "filler " * 300_000 + "one", 2: "filler " * 300_000 + "two"}
    )
    assert (
        len(
            set(
                values(
                    with_fingerprints(docs_df, build_lexicon(docs_df, (0, 1))),
                    "fingerprint",
                )
            )
        )
        == 2
    )


def test_signatures_and_subset_hashes_match_python_reference(spark):
    texts = generate_overlapping_texts(5)
    idf_range = (math.log(2.5), math.log(50))
    term_pattern = re.compile(rb"[a-z0-9\x80-\xff]+")
    terms_by_doc = {
        doc_id: set(term_pattern.findall((text or "").encode().lower()))
        for doc_id, text in texts.items()
    }
    doc_freqs = Counter(
        term for doc_terms in terms_by_doc.values() for term in doc_terms
    )
    lexicon = {
        term
        for term, count in doc_freqs.items()
        if idf_range[0] <= math.log(len(texts) / count) <= idf_range[1]
    }

    def compute_fingerprint(doc_terms):
        hashes = sorted(
            map(word_code, doc_terms & lexicon or doc_terms), key=lambda h: h ^ 2**63
        )
        digest = hashlib.sha1(
            b"".join(h.to_bytes(8, "little") for h in hashes)
        ).hexdigest()
        for subset_id, rate in enumerate(SUBSET_SAMPLING_RATES.tolist(), 1):
            sampled = [
                h
                for h in hashes
                if h * (scrambled(subset_id) | 1) % 2**64 < int(rate * 2**64)
            ]
            digest += f"{sum(map(scrambled, sampled)) % 2**64 % 0xFFFF + 1 if sampled else 0:04x}"
        return digest

    docs_df = documents(spark, texts)
    actual = dict(
        values(
            with_fingerprints(docs_df, build_lexicon(docs_df, idf_range)),
            "doc_id",
            "fingerprint",
        )
    )
    assert actual == {
        doc_id: compute_fingerprint(doc_terms)
        for doc_id, doc_terms in terms_by_doc.items()
    } and 0 < len(lexicon) < len(doc_freqs)
