"""Merkle tree manifests for verifying any copy of a corpus document by document.

Each document is a leaf. The leaves of a source, ordered by id, form a tree whose root is the
source's subroot, and the subroots form a tree whose root is the corpus root. Digests are SHA-256 in
lowercase hex, so each fills exactly one hash block. A parent caches the hash state before each of
its children. Rehashing it with a changed child resumes from that state and reads only the
replacement and its right siblings.

Trees are partitioned into tiles with a bounded number of leaves, and the tile roots are the leaves
of the next tier, so task size does not depend on source size. Hash states are not serializable:
each task computes them once for a tile and its ancestors, and reuses them for all the tile's leaves.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, octet_length, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from convoqa.functions.expressions import aliased_columns
from convoqa.llm import arrays
from convoqa.llm.documents import MAX_ID_SENTINEL
from convoqa.operators.relational import (
    filter_by_keys,
    add_global_row_number,
    skew_join,
)
from convoqa.session import store

_IDENTITY_COLUMNS = ["tree", "id", "copy"]
_PATH_SCHEMA = "array<struct<slot: int, children: array<string>>>"
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_VERIFICATION_SCHEMA = f"doc_id long, leaf string, subroot string, root string, proof {_PROOF_SCHEMA}, folded_root string"

# A tile's root is a child of its first ancestor. A tile without ancestors covers the whole corpus.
_TILE_ROOT_EXPR = "coalesce(get(path, 0).children[get(path, 0).slot], root)"


@dataclass(frozen=True)
class TreeConfig:
    """Merkle tree settings: each leaf hashes the columns in ``fields``, and each parent has up to ``fan_out`` children.

    ``tile_levels`` is the number of tree levels per tile and does not affect any digest.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_out: int = 3
    tile_levels: int = 7

    def __post_init__(self):
        if self.fan_out < 2 or self.tile_levels < 1 or not self.fields:
            raise ValueError(
                "A parent has at least two children, a tile one level and a leaf one field."
            )

    @property
    def tile_size(self) -> int:
        return self.fan_out**self.tile_levels


class Manifest(NamedTuple):
    """A corpus manifest. ``leaves`` holds each document's position; ``tiles`` holds each tile's digests and path to the root."""

    leaves: DataFrame
    tiles: DataFrame
    shape: TreeConfig

    def root(self) -> str | None:
        """Return the root digest of the corpus, or None if the corpus is empty."""
        return self.tiles.selectExpr("max(root)").first()[0]

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The config is written last, so a partial write cannot be read."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.tiles.write.parquet(f"{path}/tiles")
        config_rows = [
            (list(self.shape.fields), self.shape.fan_out, self.shape.tile_levels)
        ]
        schema = "fields array<string>, fan_out int, tile_levels int"
        self.tiles.sparkSession.createDataFrame(config_rows, schema).coalesce(
            1
        ).write.parquet(f"{path}/shape")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        fields, *sizes = spark.read.parquet(f"{path}/shape").first()
        leaves, tiles = (
            spark.read.parquet(f"{path}/{name}") for name in ("leaves", "tiles")
        )
        return cls(leaves, tiles, TreeConfig(tuple(fields), *sizes))


class ParentNode:
    """An internal node that caches, in ``states``, the hash state before each of its ``children``."""

    def __init__(self, children: Sequence[str]):
        state = hashlib.sha256()
        self.children, self.states = children, []
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()
        self.right_siblings = [
            "".join(children[slot + 1 :]) for slot in range(len(children))
        ]

    def fold(self, slot: int, replacement: str) -> str:
        """Return this node's digest with ``replacement`` substituted for the child at ``slot``."""
        state = self.states[slot].copy()
        state.update((replacement + self.right_siblings[slot]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> dict[str, str]:
        return {
            "left": "".join(self.children[:slot]),
            "right": self.right_siblings[slot],
        }


DEFAULT_TREE_CONFIG = TreeConfig()


def build_manifest(
    docs: DataFrame, shape: TreeConfig = DEFAULT_TREE_CONFIG
) -> Manifest:
    """Build the manifest of ``docs``, which must have ``doc_id``, ``source`` and the columns in ``shape.fields``.

    For the leaf hash, each field is serialized as ``-`` if null, and otherwise as its UTF-8 byte
    length, ``:`` and its string value. While a level has more than one node, each group of ``fan_out``
    digests is hashed into a parent, including a shorter final group, even of size one. A source with
    a single leaf uses that leaf as its subroot. Sources are sorted in byte order, nulls first.

    Null and empty texts hash differently, and long texts are hashed in full. Duplicate rows are
    separate leaves. Ties on ``doc_id`` are broken by the leaf digest, and null ids sort last. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    leaves, tiles = _build_leaf_layout(_compute_digests(docs, shape), shape)
    return Manifest(
        leaves, _with_root_paths(tiles, _compute_tile_roots(tiles, shape), shape), shape
    )


def update_manifest(
    manifest: Manifest, docs: DataFrame, deletes: DataFrame | None = None
) -> Manifest:
    """Incrementally apply upserts and deletes to a manifest, with the same result as a full rebuild.

    ``docs`` are upserted by (``source``, ``doc_id``), replacing all rows with that key. Keys listed in
    ``deletes`` are removed unless they also appear in ``docs``. Key matching is null-safe, and unknown
    keys in ``deletes`` are ignored. Affected sources are rebuilt from their stored digests. For the
    other sources, only the tile roots are rehashed.
    """
    shape = manifest.shape
    new_digests = store(_compute_digests(docs, manifest.shape), "digests")
    changed_keys = (
        new_digests.drop("digest")
        if deletes is None
        else new_digests.drop("digest").union(deletes.select(*_key_columns()))
    )
    affected_sources = store(changed_keys.select("tree").distinct(), "sources")
    retained_digests = _get_stored_digests(
        manifest, filter_by_keys(manifest.tiles, affected_sources)
    )
    retained_digests = filter_by_keys(
        retained_digests, changed_keys.select("tree", "id"), "left_anti"
    )
    leaves, tiles = _build_leaf_layout(retained_digests.unionByName(new_digests), shape)

    unaffected_tiles = filter_by_keys(manifest.tiles, affected_sources, "left_anti")
    tile_count_expr = f"(size + {shape.tile_size - 1}) DIV {shape.tile_size} AS size"
    tile_roots = _compute_tile_roots(tiles, shape).union(
        unaffected_tiles.selectExpr(
            "tree", tile_count_expr, "tile AS place", f"{_TILE_ROOT_EXPR} AS digest"
        )
    )
    leaves = store(
        leaves.unionByName(
            filter_by_keys(manifest.leaves, affected_sources, "left_anti")
        ),
        "leaves",
    )
    return Manifest(
        leaves,
        _with_root_paths(
            tiles.union(unaffected_tiles.select(*tiles.columns)), tile_roots, shape
        ),
        shape,
    )


def find_changed_documents(before: Manifest, after: Manifest) -> DataFrame:
    """Diff two manifests without reading any text, returning ``source``, ``doc_id`` and ``change`` per changed document.

    ``change`` is ``added``, ``removed`` or ``edited``. An extra duplicate of a row counts as added. Tiles
    with equal roots are skipped, so the manifests must use the same config and include ``doc_id`` in its fields.
    """
    if before.shape != after.shape or "doc_id" not in before.shape.fields:
        raise ValueError(
            "Only manifests of one shape, with doc_id among its fields, can be compared."
        )

    def get_changed_tile_digests(
        manifest: Manifest, other: Manifest, sign: int
    ) -> DataFrame:
        tile_roots, other_tile_roots = (
            side.tiles.selectExpr("tree", "tile", f"{_TILE_ROOT_EXPR} AS top")
            for side in (manifest, other)
        )
        changed_tiles = filter_by_keys(
            manifest.tiles, tile_roots.subtract(other_tile_roots).drop("top")
        )
        return _get_stored_digests(manifest, changed_tiles).withColumn(
            "sign", lit(sign)
        )

    signed_digests = get_changed_tile_digests(before, after, -1).union(
        get_changed_tile_digests(after, before, 1)
    )
    net_changes = (
        signed_digests.groupBy("tree", "doc_id", "digest")
        .agg(*aliased_columns(gained="sum(sign)"))
        .where("gained != 0")
    )
    change_expr = "CASE WHEN min(gained) > 0 THEN 'added' WHEN max(gained) < 0 THEN 'removed' ELSE 'edited' END"
    return net_changes.groupBy(
        *aliased_columns(source="substr(nullif(tree, ''), 2)"), "doc_id"
    ).agg(*aliased_columns(change=change_expr))


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify ``docs`` against a manifest, returning one row for each document present in either.

    ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest. The proof lists the concatenated
    ``left`` and ``right`` sibling digests at each level up to the root. ``folded_root`` is the root recomputed
    from the document in ``docs`` and those siblings, and ``verified`` is true if it equals ``root``.

    Documents are matched null-safely on ``source`` and ``doc_id``. A document missing from ``docs`` has a
    null ``folded_root``, and one missing from the manifest has only its id; both fail verification.
    Duplicate rows are matched one to one. So are different rows that share an id, in leaf digest order,
    so changing one of them can make the others fail too. Other columns are ignored.
    """
    shape = manifest.shape
    actual_leaves = _index_leaves(_compute_digests(docs, shape)).selectExpr(
        *_IDENTITY_COLUMNS, "doc_id AS found_id", "digest AS found"
    )
    joined = store(
        manifest.leaves.join(actual_leaves, _IDENTITY_COLUMNS, "full"), "matched"
    )
    actual_by_tile = (
        joined.where("place IS NOT NULL")
        .groupBy("tree", *aliased_columns(tile=f"place DIV {shape.tile_size}"))
        .agg(
            *aliased_columns(
                leaves="sort_array(collect_list(struct(place, doc_id, found)))"
            )
        )
        .selectExpr("tree", "tile", "leaves.doc_id AS doc_ids", "leaves.found AS found")
    )
    # Tile rows are few and small but expensive to process, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = manifest.tiles.join(actual_by_tile, ["tree", "tile"]).repartition(
        num_partitions, "tree", "tile"
    )
    unmatched_docs = joined.where("place IS NULL").selectExpr("found_id AS doc_id")
    results = _map_tiles(
        tiles, partial(_fold_tile, shape), _VERIFICATION_SCHEMA
    ).unionByName(unmatched_docs, allowMissingColumns=True)
    return results.selectExpr("*", "coalesce(folded_root = root, false) AS verified")


def _key_columns() -> list[Column]:
    return aliased_columns(
        tree="coalesce('+' || source, '')",
        id=f"coalesce(bigint(doc_id), {MAX_ID_SENTINEL})",
        doc_id="bigint(doc_id)",
    )


def _compute_digests(docs: DataFrame, shape: TreeConfig) -> DataFrame:
    """Return each row's ``_key_columns`` and ``digest``. Hashing happens in the scan stage, so text is never shuffled."""
    values = (
        col(f"`{name.replace('`', '``')}`").cast("string") for name in shape.fields
    )
    length_prefixed = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return docs.select(
        *_key_columns(), sha2(concat(*length_prefixed), 256).alias("digest")
    )


def _get_stored_digests(manifest: Manifest, tiles: DataFrame) -> DataFrame:
    """Return the stored leaf digests of the given manifest ``tiles``, in the schema of ``_compute_digests``."""
    nodes = tiles.selectExpr("tree", "tile", "posexplode(digests) AS (node, digest)")
    positioned_digests = nodes.selectExpr(
        "tree", f"tile * {manifest.shape.tile_size} + node AS place", "digest"
    )
    return manifest.leaves.join(positioned_digests, ["tree", "place"]).select(
        "tree", "id", "doc_id", "digest"
    )


def _build_leaf_layout(
    digests: DataFrame, shape: TreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the documents' leaf positions, and their digests grouped into tiles."""
    leaves = store(_placed(_index_leaves(digests)), "leaves")
    return leaves.select(*_IDENTITY_COLUMNS, "doc_id", "place"), store(
        _group_into_tiles(leaves, shape), "tiles"
    )


def _with_root_paths(
    tiles: DataFrame, tile_roots: DataFrame, shape: TreeConfig
) -> DataFrame:
    """Add each tile's ``subroot``, the corpus ``root``, and the ``path`` from the tile root through the subroot to the root."""
    source_paths = store(_compute_ancestor_paths(tile_roots, shape), "paths")

    subroots = add_global_row_number(
        source_paths.where("place = 0").selectExpr("tree AS of_tree", "top AS digest"),
        ["of_tree"],
    )
    subroots = store(
        subroots.selectExpr("of_tree", "'' AS tree", "place - 1 AS place", "digest"),
        "subroots",
    )
    subroot_paths = _compute_ancestor_paths(
        subroots.withColumn("size", lit(subroots.count())), shape
    ).join(subroots, ["tree", "place"])
    subroot_paths = subroot_paths.selectExpr(
        "of_tree AS tree", "path AS above", "top AS root"
    )

    paths = skew_join(source_paths, subroot_paths, "tree").selectExpr(
        "tree", "place AS tile", "path || above AS path", "top AS subroot", "root"
    )
    return store(tiles.join(paths, ["tree", "tile"]), "manifest")


def _index_leaves(digests: DataFrame) -> DataFrame:
    """Add a global row number ``place`` and the duplicate index ``copy``, which completes ``_IDENTITY_COLUMNS``."""
    numbered = add_global_row_number(
        store(digests, "digests"), ["tree", "id", "digest"]
    )
    duplicate_keys = (
        numbered.groupBy("tree", "id")
        .agg(*aliased_columns(first="min(place)", rows="count(*)"))
        .where("rows > 1")
    )
    copy_index_expr = "place - coalesce(first, place) AS copy"
    return skew_join(numbered, duplicate_keys, ["tree", "id"], "left").selectExpr(
        *numbered.columns, copy_index_expr
    )


def _placed(leaves: DataFrame) -> DataFrame:
    """Convert ``place`` to a zero-based position within each tree, and add the tree's ``size``."""
    tree_stats = leaves.groupBy("tree").agg(
        *aliased_columns(first="min(place)", size="count(*)")
    )
    return (
        skew_join(leaves, tree_stats, "tree")
        .withColumn("place", expr("place - first"))
        .drop("first")
    )


def _group_into_tiles(nodes: DataFrame, shape: TreeConfig) -> DataFrame:
    """Collect the ordered ``digests`` of each ``tile``. ``nodes`` must have ``tree``, ``size``, ``place`` and ``digest``."""
    ordered_digests = aliased_columns(
        digests="sort_array(collect_list(struct(place, digest))).digest"
    )
    return nodes.groupBy(
        "tree", "size", *aliased_columns(tile=f"place DIV {shape.tile_size}")
    ).agg(*ordered_digests)


def _compute_tile_roots(tiles: DataFrame, shape: TreeConfig) -> DataFrame:
    """Return the root of each tile as a node of the next tier."""

    def compute_root(tile: dict) -> dict:
        num_tiles = -(-tile["size"] // shape.tile_size)
        return {
            "tree": [tile["tree"]],
            "size": [num_tiles],
            "place": [tile["tile"]],
            "digest": [_grow(shape, tile)[1]],
        }

    return _map_tiles(
        tiles, compute_root, "tree string, size long, place long, digest string"
    )


def _compute_ancestor_paths(nodes: DataFrame, shape: TreeConfig) -> DataFrame:
    """Return each node's ``tree``, ``place`` and ancestor ``path``, with the root of its tree as ``top``."""

    def compute_tile_paths(tile: dict) -> dict:
        (levels, tile_root), num_leaves = _grow(shape, tile), len(tile["digests"])
        paths = [
            [
                (slot, parent.children)
                for parent, slot in _iter_ancestors(shape, levels, node_index)
            ]
            for node_index in range(num_leaves)
        ]
        positions = tile["tile"] * shape.tile_size + np.arange(num_leaves)
        return {
            "tree": [tile["tree"]] * num_leaves,
            "place": positions,
            "path": paths,
            "top": [tile_root] * num_leaves,
        }

    tiles = store(_group_into_tiles(nodes, shape), "tiles")
    tile_paths = _map_tiles(
        tiles,
        compute_tile_paths,
        f"tree string, place long, path {_PATH_SCHEMA}, top string",
    )
    if tiles.where("tile > 0").isEmpty():
        return tile_paths
    upper_paths = _compute_ancestor_paths(
        _compute_tile_roots(tiles, shape), shape
    ).toDF("tree", "tile", "above", "top")
    tile_paths = tile_paths.selectExpr(
        "tree", "place", "path", f"place DIV {shape.tile_size} AS tile"
    )
    return tile_paths.join(upper_paths, ["tree", "tile"]).selectExpr(
        "tree", "place", "path || above AS path", "top"
    )


def _grow(shape: TreeConfig, tile: dict) -> tuple[list[list[ParentNode]], str]:
    """Return a tile's parent nodes by level, and its root digest.

    Adds up to ``tile_levels`` levels, stopping early only when the whole tree (not just this tile) is down to one node.
    """
    levels, digests, level_size = [], tile["digests"], tile["size"]
    while level_size > 1 and len(levels) < shape.tile_levels:
        levels.append(
            [ParentNode(children) for children in batched(digests, shape.fan_out)]
        )
        digests, level_size = [parent.digest for parent in levels[-1]], -(
            -level_size // shape.fan_out
        )
    return levels, digests[0]


def _iter_ancestors(
    shape: TreeConfig, levels: list[list[ParentNode]], node_index: int
) -> Iterator[tuple[ParentNode, int]]:
    """Yield each of a node's ancestors within its tile, with the child slot that leads to the node."""
    for parents in levels:
        node_index, slot = divmod(node_index, shape.fan_out)
        yield parents[node_index], slot


def _fold_tile(shape: TreeConfig, tile: dict) -> dict:
    levels = _grow(shape, tile)[0]
    num_leaves = len(tile["digests"])
    tile_ancestors = [
        (ParentNode(step["children"]), step["slot"]) for step in tile["path"]
    ]

    def recompute_root(node_index: int, digest: str) -> str:
        for parent, slot in (
            *_iter_ancestors(shape, levels, node_index),
            *tile_ancestors,
        ):
            digest = parent.fold(slot, digest)
        return digest

    return {
        "doc_id": tile["doc_ids"],
        "leaf": tile["digests"],
        "subroot": [tile["subroot"]] * num_leaves,
        "root": [tile["root"]] * num_leaves,
        "proof": _build_proofs(shape, levels, tile_ancestors, num_leaves),
        "folded_root": [
            digest and recompute_root(node_index, digest)
            for node_index, digest in enumerate(tile["found"])
        ],
    }


def _build_proofs(
    shape: TreeConfig,
    levels: list[list[ParentNode]],
    tile_ancestors: list[tuple[ParentNode, int]],
    num_leaves: int,
) -> pa.ListArray:
    """Build the Merkle proof of every leaf in a tile. Each node's siblings are concatenated once and reused."""
    steps = []
    step_indices = np.zeros((num_leaves, len(levels) + len(tile_ancestors)), np.int64)
    for level, parents in enumerate(levels):
        step_indices[:, level] = (
            len(steps) + np.arange(num_leaves) // shape.fan_out**level
        )
        steps += [
            parent.siblings(slot)
            for parent in parents
            for slot in range(len(parent.children))
        ]
    step_indices[:, len(levels) :] = len(steps) + np.arange(len(tile_ancestors))
    steps += [parent.siblings(slot) for parent, slot in tile_ancestors]
    step_array = pa.array(steps, pa.struct({"left": pa.string(), "right": pa.string()}))
    return arrays.to_list_array(
        step_array.take(step_indices.ravel()),
        np.arange(num_leaves + 1) * step_indices.shape[1],
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[dict], dict], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield pa.record_batch(
                    func(batch[row_index : row_index + 1].to_pylist()[0]), arrow_schema
                )

    return tiles.mapInArrow(process_batches, schema)
