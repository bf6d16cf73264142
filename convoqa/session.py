"""SparkSession setup, shared storage for intermediate results, and parallelism helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LARGE_INPUT_SETTING = "spark.convoqa.largeInputBytes"
_PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark's minimum input split size when reading files.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 64 * 1024

# These settings only affect performance and stability, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("convoqa").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def limit_python_batches(spark: SparkSession, max_bytes: int) -> None:
    """Cap the session's Arrow batches for Python at ``max_bytes``, unless a lower limit is already set."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > max_bytes:
        spark.conf.set(_PYTHON_BATCH_SETTING, str(max_bytes))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="convoqa-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet so that downstream reads get column pruning and row group skipping."""
    folder = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_temp_view(df: DataFrame) -> str:
    """Register ``df`` as a uniquely named temporary view and return the name."""
    name = f"convoqa_input_{uuid.uuid4().hex}"
    df.createTempView(name)
    return name


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df`` from plan statistics."""
    leaves = _logical_plan(df).collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def is_large(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are large enough to justify an extra pass that avoids a shuffle."""
    return estimate_source_bytes(df) >= int(
        df.sparkSession.conf.get(LARGE_INPUT_SETTING, str(2**30))
    )


def repartition_for_compute(df: DataFrame, *partition_exprs: str) -> DataFrame:
    """Repartition ``df`` across the available cores ahead of a compute-heavy step.

    Spark sizes tasks by bytes, so a small input would otherwise run on one core. An input large
    enough to use every core is not shuffled. Rows with equal ``partition_exprs`` values go to the
    same partition. Nondeterministic plans, such as calls to a hosted model, are not repartitioned
    because a task retry could assign their rows to different partitions.
    """
    source_bytes = estimate_source_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, source_bytes // _MIN_BYTES_PER_TASK)
    if (
        num_partitions < 2
        or source_bytes >= num_cores * _MIN_SPLIT_BYTES
        or not _logical_plan(df).deterministic()
    ):
        return df
    return df.repartition(num_partitions, *map(expr, partition_exprs))


def _logical_plan(df: DataFrame):
    return df._jdf.queryExecution().analyzed()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
