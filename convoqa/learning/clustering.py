"""Cluster calls by topic using k-means on L2-normalized word counts.

MLlib computes a fast initial clustering on fixed-size hashed features. The result is then validated
and, if necessary, refined on the exact word counts. The exact centroids have one entry per word in
the vocabulary, so they stay in a DataFrame.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from convoqa.functions.expressions import double_literal, aliased_columns
from convoqa.functions.text import word_count_norm, words
from convoqa.operators.relational import size_aware_join
from convoqa.session import materialize, store

MAX_REASSIGNED_FRACTION = 0.025

_SEED = 1
_EPSILON = 1e-9


def cluster_calls(
    transcripts_df: DataFrame, k: int = 8, hashed_dimensions: int = 2**14
) -> DataFrame:
    """Return the ``cluster_id`` and ``distance`` to the centroid for each file that contains words.

    ``transcripts_df`` has one ``transcription`` per ``file_path``. Iterates until convergence: at most
    ``MAX_REASSIGNED_FRACTION`` of the files are closer to another centroid, and no cluster is empty while
    another could be split. Each iteration reduces the sum of squared distances, so convergence is guaranteed.
    """
    bags_df = materialize(_build_bags_of_words(transcripts_df))
    num_files = bags_df.count()
    if not num_files:
        return bags_df.selectExpr("file_path", "0 AS cluster_id", "0D AS distance")
    assigned_df = _assign_initial_clusters(bags_df, num_files, k, hashed_dimensions)
    while True:
        cluster_sizes = dict(assigned_df.groupBy("cluster_id").count().collect())
        distances_df = _with_distances(assigned_df, cluster_sizes)
        empty_clusters = [
            cluster for cluster in range(k) if cluster not in cluster_sizes
        ]
        reassigned_df = (
            _reseed_empty_cluster(distances_df, empty_clusters[0])
            if empty_clusters
            else None
        )
        if (
            reassigned_df is None
            and distances_df.selectExpr("avg(int(nearest != cluster_id))").first()[0]
            > MAX_REASSIGNED_FRACTION
        ):
            reassigned_df = distances_df.selectExpr(
                "file_path", "nearest AS cluster_id"
            )
        if reassigned_df is None:
            return distances_df.selectExpr(
                "file_path",
                "cluster_id",
                "round(sqrt(greatest(own, 0D)), 9) AS distance",
            )
        # Write out the assignments to get accurate size statistics, so planner estimates do not compound per iteration.
        assigned_df = materialize(
            bags_df.join(store(reassigned_df, "clusters"), "file_path")
        )


def _build_bags_of_words(transcripts_df: DataFrame) -> DataFrame:
    """Return each ``file_path`` with its ``words`` and the L2 ``norm`` of their counts, dropping files without words."""
    # The generator blocks filter pushdown, which would tokenize the text a second time.
    bags_df = transcripts_df.selectExpr(
        "file_path", f"explode(array({words('transcription')})) AS words"
    ).filter("size(words) > 0")
    return bags_df.selectExpr("*", f"{word_count_norm('words')} AS norm")


def _assign_initial_clusters(
    bags_df: DataFrame, num_files: int, k: int, num_features: int
) -> DataFrame:
    """Add an initial ``cluster_id`` to ``bags_df``.

    Duplicate vectors are merged into one weighted point. Partitioning and sort order depend only on
    the data, so the seed selects the same initial centroids on every run.
    """
    counts_df = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features
    ).transform(bags_df)
    vectors_df = Normalizer(inputCol="counts", outputCol="features").transform(
        counts_df
    )
    weighted_df = vectors_df.groupBy("features").count()
    num_partitions = math.isqrt(num_files // 500) + 1
    points_df = materialize(
        weighted_df.repartition(num_partitions, "features").sortWithinPartitions(
            "features"
        )
    )
    k = points_df.limit(k).count()
    if k < 2:
        return bags_df.selectExpr("*", "0 AS cluster_id")
    kmeans = KMeans(
        k=k,
        initMode="random",
        seed=_SEED,
        maxIter=15,
        weightCol="count",
        predictionCol="cluster_id",
    )
    return materialize(
        kmeans.fit(points_df).transform(vectors_df).drop("counts", "features")
    )


def _with_distances(assigned_df: DataFrame, cluster_sizes: dict[int, int]) -> DataFrame:
    """Compute each file's squared distance to its ``own`` centroid, its ``nearest`` cluster and a ``signature``.

    The signature is a random projection used to identify identical vectors.
    """
    tokens_df = assigned_df.selectExpr(
        "file_path", "cluster_id", "1 / norm AS weight", "explode(words) AS word"
    )
    centroid_exprs = {
        f"centre_{c}": f"sum(IF(cluster_id = {c}, weight, 0D)) / {size}"
        for c, size in cluster_sizes.items()
    }
    centroids_df = tokens_df.groupBy("word").agg(*aliased_columns(**centroid_exprs))
    dot_product_exprs = {f"dot_{c}": f"sum(weight * centre_{c})" for c in cluster_sizes}
    dot_products_df = materialize(
        size_aware_join(tokens_df, centroids_df, "word")
        .groupBy("file_path", "cluster_id")
        .agg(
            *aliased_columns(
                **dot_product_exprs, signature="sum(weight * hash(word) / pow(2, 31))"
            )
        )
    )
    # A centroid is the mean of its members, so its squared norm equals their mean dot product with it.
    squared_norms = dot_products_df.selectExpr(
        *(f"avg(IF(cluster_id = {c}, dot_{c}, NULL))" for c in cluster_sizes)
    ).first()
    distances = {
        c: f"1 - 2 * dot_{c} + {double_literal(squared_norm)}"
        for c, squared_norm in zip(cluster_sizes, squared_norms, strict=True)
    }
    candidates = ", ".join(
        f"struct({distance} AS distance, {c} AS cluster_id)"
        for c, distance in distances.items()
    )
    return dot_products_df.selectExpr(
        "*",
        f"CASE cluster_id {' '.join(f'WHEN {c} THEN {distance}' for c, distance in distances.items())} END AS own",
        f"array_min(array({candidates})) AS best",
    ).selectExpr(
        "*",
        f"IF(best.distance < own - {_EPSILON}, best.cluster_id, cluster_id) AS nearest",
    )


def _reseed_empty_cluster(
    distances_df: DataFrame, empty_cluster_id: int
) -> DataFrame | None:
    """Reassign the vector farthest from its centroid to ``empty_cluster_id``; return None if all distances are zero."""
    farthest = (
        distances_df.filter(f"own > {_EPSILON}")
        .orderBy(desc(F.round("own", 9)), "file_path")
        .first()
    )
    if farthest is None:
        return None
    is_farthest = f"abs(signature - {double_literal(farthest.signature)}) < {_EPSILON}"
    return distances_df.selectExpr(
        "file_path", f"IF({is_farthest}, {empty_cluster_id}, cluster_id) AS cluster_id"
    )
