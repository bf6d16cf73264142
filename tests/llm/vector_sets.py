"""Helpers for building small embedding datasets in tests."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, list | None, int | None]]

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 0.0],
    [1.0, -math.inf],
]

_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def table(rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row, strict=True)) for row in rows[::-1]], _SCHEMA
    )


def embeddings(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a (vec_id, embedding, label) DataFrame that spans multiple partitions and is not sorted by id."""
    return spark.createDataFrame(table(rows)).repartition(3)


def read_embedding_rows(data_dir: str) -> Rows:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/embeddings.parquet", schema=_SCHEMA
        ).to_pylist()
    ]


def generate_clustered_vectors(
    seed: int, num_vectors: int, width: int = 16, clusters: int = 30, noise: float = 0.1
) -> np.ndarray:
    """Generate approximately unit-norm vectors clustered around random centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(clusters, width))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    offsets = noise * rng.normal(size=(num_vectors, width)) / math.sqrt(width)
    return (centroids[rng.integers(clusters, size=num_vectors)] + offsets).astype(
        np.float32
    )


def make_embedding_rows(vectors: np.ndarray, num_labels: int = 4) -> Rows:
    return [
        (vec_id, vector, vec_id * 7 % 11 % num_labels)
        for vec_id, vector in enumerate(vectors.tolist())
    ]
