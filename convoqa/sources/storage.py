"""Path and listing helpers built on the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def list_path_numbers(spark: SparkSession, prefix: str, suffix: str = "") -> list[int]:
    """List the numbers for which the path ``<prefix><number><suffix>`` exists, in ascending order."""
    name_prefix = prefix.rpartition("/")[2]
    paths = glob_paths(spark, f"{prefix}[0-9]*{suffix}")
    return sorted(
        int(path.removesuffix(suffix).rpartition("/")[2].removeprefix(name_prefix))
        for path in paths
    )


def create_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and any missing parents if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.create(path, False).close()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
