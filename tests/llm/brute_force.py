"""Pure-Python reference implementations of the corpus operators. Text operators take a dict of id to text."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations

Texts = dict[int, str | None]

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def covered(starts, width: int) -> set[int]:
    return {pos for start in starts for pos in range(start, start + width)}


def spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )


def without(items, positions: set[int]) -> list:
    return [item for pos, item in enumerate(items) if pos not in positions]


def repeated_bytes(texts: Texts, width: int) -> dict[int, set[int]]:
    ngrams_by_doc = {
        doc_id: windows((text or "").encode(), width) for doc_id, text in texts.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    return {
        doc_id: covered(
            (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1), width
        )
        for doc_id, ngrams in ngrams_by_doc.items()
    }


def find_repeated_windows(
    sequences: dict[int, tuple], width: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(sequences):
        starts = []
        for start, window in enumerate(windows(sequences[doc_id], width)):
            if window in seen:
                starts.append(start)
            seen.add(window)
        removed[doc_id] = covered(starts, width)
    return removed


def repeated_words(texts: Texts, width: int) -> dict[int, set[int]]:
    return find_repeated_windows(
        {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}, width
    )


def repeated_lines(texts: Texts, width: int) -> dict[int, set[int]]:
    non_blank_lines = {
        doc_id: {
            i: line.strip(" \t\x0b\x0c\r")
            for i, line in enumerate((text or "").split("\n"))
            if split_words(line)
        }
        for doc_id, text in texts.items()
    }
    repeats = find_repeated_windows(
        {doc_id: tuple(lines.values()) for doc_id, lines in non_blank_lines.items()},
        width,
    )
    removed = {doc_id: set() for doc_id in texts}
    for doc_id, positions in repeats.items():
        line_numbers = list(non_blank_lines[doc_id])
        for start, end in spans(positions):
            removed[doc_id].update(
                range(line_numbers[start], line_numbers[end - 1] + 1)
            )
    return removed


def text_counts(text: str | None) -> dict[str, int]:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(windows(words, 3))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            covered(
                (
                    i
                    for i, trigram in enumerate(windows(words, 3))
                    if trigram_counts[trigram] > 1
                ),
                3,
            )
        ),
    }


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tuple(word.encode().lower() for word in split_words(text))
    return set(windows(words, min(width, len(words)))) if words else set()


def jaccard_groups(
    texts: Texts, width: int = 5, percent: int = 80
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the smallest id in its connected component."""
    shingle_ids = {}
    sets = {
        i: {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(text, width)
        }
        for i, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        sizes = sorted((len(sets[left]), len(sets[right])))
        if (
            sizes[0]
            and components[left] != components[right]
            and 100 * sizes[0] >= percent * sizes[1]
        ):
            common = len(sets[left] & sets[right])
            if 100 * common >= percent * (sum(sizes) - common):
                low, high = sorted((components[left], components[right]))
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return {doc_id: (len(sets[doc_id]), components[doc_id]) for doc_id in texts}


def jaccard_links(
    texts: Texts, width: int = 5, percent: int = 80
) -> list[tuple[int, int, int, float]]:
    """Return all near-duplicate id pairs in ascending order, with their shared shingle count and Jaccard similarity."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(texts), 2)
    )
    return [
        (a, b, common, common / union)
        for a, b, common, union in sizes
        if 100 * common >= percent * union > 0
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_verdicts(
    rows: list[tuple], modified_rows: list[tuple], fan_out: int
) -> list[tuple]:
    """Verify ``modified_rows`` against the Merkle tree of ``rows``. Each row must start with an id and a source.

    Returns (id, leaf hash, subtree root, root, proof, recomputed root, is valid) for each row.
    """

    def hash_leaf(row: tuple) -> str:
        return sha256(
            "".join(
                "-" if value is None else f"{len(str(value).encode())}:{value}"
                for value in row
            )
        )

    def compute_root_and_proof(nodes: list[str], index: int) -> tuple[str, list]:
        proof = []
        while len(nodes) > 1:
            first = index - index % fan_out
            proof.append(
                (
                    "".join(nodes[first:index]),
                    "".join(nodes[index + 1 : first + fan_out]),
                )
            )
            nodes = [
                sha256("".join(nodes[start : start + fan_out]))
                for start in range(0, len(nodes), fan_out)
            ]
            index //= fan_out
        return nodes[0], proof

    trees = [
        sorted(
            (old[0] is None, old[0], hash_leaf(old), hash_leaf(new))
            for old, new in zip(rows, modified_rows)
            if old[1] == source
        )
        for source in sorted(
            {row[1] for row in rows},
            key=lambda name: (name is not None, (name or "").encode()),
        )
    ]
    subroots = [
        compute_root_and_proof([entry[2] for entry in tree], 0)[0] for tree in trees
    ]
    results = []
    for tree_index, tree in enumerate(trees):
        root, subroot_proof = compute_root_and_proof(subroots, tree_index)
        for leaf_index, (_, doc_id, recorded_hash, computed_hash) in enumerate(tree):
            proof = (
                compute_root_and_proof([entry[2] for entry in tree], leaf_index)[1]
                + subroot_proof
            )
            for left, right in proof:
                computed_hash = sha256(left + computed_hash + right)
            results.append(
                (
                    doc_id,
                    recorded_hash,
                    subroots[tree_index],
                    root,
                    proof,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return results


def hard_negatives(rows: list[tuple], every: int) -> list[tuple]:
    """Mine triplets from (id, vector, label) rows, using those with an id divisible by ``every`` as anchors."""
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor, anchor_vector, anchor_label in (
        row for row in rows if row[0] % every == 0
    ):
        scored = [
            (math.sumprod(anchor_vector, vector), vec_id, label)
            for vec_id, vector, label in rows
        ]
        ranking = sorted(
            (row for row in scored if row[1] != anchor),
            key=lambda row: (-row[0], row[1]),
        )
        for pos_score, positive, _ in [
            row for row in ranking if row[2] == anchor_label
        ][:5]:
            negatives = [
                row
                for row in ranking
                if row[2] != anchor_label
                and 50 * pos_score <= 100 * row[0] <= 95 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, row[1], pos_score, row[0])
                for rank, row in enumerate(negatives[:3], 1)
            ]
    return sorted(triplets)


def scrambled(value: int) -> int:
    """Apply the SplitMix64 finaliser."""
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def word_code(word: bytes) -> int:
    """Hash a word by mixing each 8-byte chunk with the remaining byte count and summing the results."""
    chunks = (
        int.from_bytes(word[i : i + 8], "little") + (len(word) - i) * GOLDEN_RATIO_64
        for i in range(0, len(word), 8)
    )
    return sum(map(scrambled, chunks)) % 2**64
