"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.llm.brute_force import Texts

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " padded \n",
    "no\xa0break space \x1c \x85",
    "nul\0byte nul\0",
    "İstanbul ΟΔΟΣ é 🙂 番号",
    "a" * 300,
    "ha " * 80,
    "<|endoftext|> <s> ~ ~ ~ ~",
]

_VOCABULARY = [
    "the",
    "The",
    "of",
    "and",
    "é",
    "番号",
    "longer-than-sixteen-bytes",
    *(f"wording{n}" for n in range(40)),
]


def documents(spark: SparkSession, texts: Texts | list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame that has multiple partitions and is not sorted by id."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)[::-1]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def generate_text(
    rng: random.Random, num_words: int, separators: tuple[str, ...] = (" ",)
) -> str:
    return "".join(
        rng.choice(separators) + rng.choice(_VOCABULARY) for _ in range(num_words)
    ).lstrip()


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random edits to ``text``, each replacing a word with zero, one or two random words."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + 1] = rng.choices(_VOCABULARY, k=rng.randrange(3))
    return " ".join(words)


def generate_overlapping_texts(seed: int, count: int = 120) -> Texts:
    """Return two copies of each edge case, plus texts that mix new words with arbitrary substrings of earlier texts."""
    rng = random.Random(seed)
    texts = EDGE_CASE_TEXTS * 2
    while len(texts) < count:
        parts = []
        for _ in range(rng.randint(1, 3)):
            source = rng.choice(texts) or ""
            start = rng.randrange(len(source) + 1)
            new_text = generate_text(
                rng, rng.randrange(50), (" ", " ", " ", "\n", " \r\n", "\n\n")
            )
            parts.append(
                rng.choice(
                    [
                        new_text,
                        new_text,
                        source[start : start + 400],
                        edited(rng, source[:900], 1),
                    ]
                )
            )
        texts.append(rng.choice(["", "\n"]).join(parts))
    return dict(zip(rng.sample(range(-5, 10 * count), count), texts, strict=True))


def generate_near_duplicate_groups(seed: int) -> Texts:
    """Generate texts of varying length, each with variants above and below the similarity threshold."""
    rng = random.Random(seed)
    texts = EDGE_CASE_TEXTS * 2
    for num_words in (3, 8, 12, 20, 36, 68, 130, 260):
        variants = [generate_text(rng, num_words)]
        for _ in range(22):
            source = rng.choice(variants[:4])
            variants.append(
                rng.choice(
                    [
                        edited(rng, source, 1 + num_words // 45),
                        f"{source} {generate_text(rng, 2)}",
                    ]
                )
            )
        texts += variants
    return dict(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


def read_texts(data_dir: str) -> Texts:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def index_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
