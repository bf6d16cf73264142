import pytest
from pyspark.sql.functions import lit

from convoqa.llm.merkle_manifest import (
    Manifest,
    ParentNode,
    TreeConfig,
    build_manifest,
    find_changed_documents,
    update_manifest,
    verify_documents,
)
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import EDGE_CASE_TEXTS

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"

# The last two non-ASCII sources would sort in the opposite order under UTF-16.
SOURCE_SIZES = {
    "hot": 82,
    None: 10,
    "": 1,
    "Z": 9,
    "a": 28,
    "é": 2,
    "～": 3,
    "🙂": 4,
    "x": 1,
    "y": 27,
}


def corpus():
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    texts = [
        *EDGE_CASE_TEXTS,
        "long\n" * 200_000,
        *(f"line\n{i}" for i in range(len(sources))),
    ]
    return [
        (i * 37 % 211 - 5, source, i % 4 and "en" or None, i or None, texts[i])
        for i, source in enumerate(sources)
    ]


def verdicts(manifest, docs):
    rows = verify_documents(manifest, docs).collect()
    return sorted(
        (
            (*row[:4], row.proof and [tuple(level) for level in row.proof], *row[5:])
            for row in rows
        ),
        key=repr,
    )


def test_fold_recomputes_digest_without_reading_left_siblings():
    children = [sha256(letter) for letter in "abc"]
    parent = ParentNode(children)
    replacement = sha256("z")
    parent.children = None
    for slot in range(3):
        assert parent.fold(slot, replacement) == sha256(
            "".join([*children[:slot], replacement, *children[slot + 1 :]])
        )
        assert parent.fold(slot, children[slot]) == parent.digest


@pytest.mark.parametrize(
    "shape",
    [TreeConfig(), TreeConfig(tile_levels=1), TreeConfig(fan_out=2, tile_levels=3)],
)
def test_digests_and_proofs_match_reference_tree(spark, shape):
    rows = corpus()
    tampered_rows = [(*row[:4], "tampered") if row[0] % 3 == 0 else row for row in rows]
    extra_cols = [
        lit("theirs").alias(name)
        for name in ("id", "tree", "place", "digest", "leaf", "root", "a.b")
    ]
    original_df, tampered_df = (
        spark.createDataFrame(data, DOCUMENT_SCHEMA).select(*extra_cols, "*")
        for data in (rows, tampered_rows)
    )
    actual = verdicts(build_manifest(original_df, shape), tampered_df)
    assert actual == sorted(
        brute_force.merkle_verdicts(rows, tampered_rows, shape.fan_out), key=repr
    )
    assert {row[0] for row in actual if not row[-1]} == {
        row[0] for row in rows if row[0] % 3 == 0
    }


def test_duplicate_rows_and_duplicate_or_null_ids_get_separate_leaves(spark):
    rows = [(1, "a", None, None, "same")] * 30 + [
        (doc_id, "a", "en", 1, text) for doc_id in (2, None) for text in "xy"
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    expected = sorted(brute_force.merkle_verdicts(rows, rows, 3), key=repr)
    assert verdicts(build_manifest(docs, TreeConfig(tile_levels=2)), docs) == expected


def test_saved_manifest_detects_missing_added_and_duplicated_documents(spark, tmp_path):
    rows = [(doc_id, "a", "en", 1, "x") for doc_id in range(5)]
    original_manifest = build_manifest(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        TreeConfig(fields=("doc_id", "text"), fan_out=4),
    )
    original_manifest.write(str(tmp_path / "manifest"))
    loaded_manifest = Manifest.read(spark, str(tmp_path / "manifest"))
    modified_df = spark.createDataFrame(
        [*rows[1:4], rows[3], (4, "a", "de", 1, "x"), (9, "a", "en", 1, "x")],
        DOCUMENT_SCHEMA,
    )
    results = verify_documents(loaded_manifest, modified_df).collect()
    failures = sorted(
        (row.doc_id, row.leaf is not None) for row in results if not row.verified
    )
    assert failures == [(0, True), (3, False), (9, False)] and len(results) == 7
    assert (
        loaded_manifest.root()
        == original_manifest.root()
        == max(row.root or "" for row in results)
    )


def test_incremental_update_matches_full_rebuild_and_reports_changes(spark):
    rows = corpus()
    edited_row, deleted_row, singleton_row = (
        next(row for row in rows if row[1] == source) for source in ("hot", None, "x")
    )
    duplicated_row = next(row for row in rows if row[1] == "é")
    upserts = [
        (*edited_row[:4], "edited"),
        duplicated_row,
        duplicated_row,
        (-9, "hot", None, None, None),
        (None, "new", "en", 1, "x"),
    ]
    deleted_keys = {deleted_row[:2], singleton_row[:2], (999, "a")}
    updated_rows = [
        row
        for row in rows
        if row[:2] not in deleted_keys | {upsert[:2] for upsert in upserts}
    ] + upserts

    before = build_manifest(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), TreeConfig(tile_levels=2)
    )
    deletes_df = spark.createDataFrame(list(deleted_keys), "doc_id long, source string")
    after = update_manifest(
        before,
        spark.createDataFrame(upserts, DOCUMENT_SCHEMA).withColumn("tree", lit(1)),
        deletes_df,
    )
    expected = sorted(
        brute_force.merkle_verdicts(updated_rows, updated_rows, 3), key=repr
    )
    assert (
        verdicts(after, spark.createDataFrame(updated_rows, DOCUMENT_SCHEMA))
        == expected
    )
    assert {tuple(row) for row in find_changed_documents(before, after).collect()} == {
        ("hot", edited_row[0], "edited"),
        ("hot", -9, "added"),
        ("é", duplicated_row[0], "added"),
        ("new", None, "added"),
        (None, deleted_row[0], "removed"),
        ("x", singleton_row[0], "removed"),
    }


def test_empty_update_is_a_no_op(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], DOCUMENT_SCHEMA)
    before = build_manifest(docs)
    after = update_manifest(before, docs.limit(0))
    assert (
        after.root() == before.root()
        and find_changed_documents(before, after).isEmpty()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_root_is_none_for_empty_corpus_and_leaf_digest_for_single_document(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    manifest = build_manifest(docs)
    leaf = sha256("1:1----")
    assert manifest.root() == (leaf if rows else None)
    assert verdicts(manifest, docs) == [(1, leaf, leaf, leaf, [], leaf, True)] * len(
        rows
    )
