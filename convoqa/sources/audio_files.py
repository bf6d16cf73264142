"""Readers for WAV folders and audio tables, plus UDFs that load individual recordings on executors."""

from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from convoqa.functions import paths
from convoqa.functions.expressions import quote_identifier
from convoqa.sources import storage
from convoqa.sources.folder import UNLIMITED_FILE_AGE, DataFolder
from convoqa.sources.tables import RECORDINGS, Table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Recursive lookup disables partition discovery, which would treat a subfolder named "a=b" as a partition.
_WAV_READ_OPTIONS = {"pathGlobFilter": "*.[wW][aA][vV]", "recursiveFileLookup": "true"}


def read_audio_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty, non-hidden WAV files directly inside ``folder``.

    No audio is loaded unless ``file_content`` is selected. If PyArrow supports the file system,
    the result also has a ``file_uri`` column for ``file_reader``.
    """
    return _to_recordings(
        spark.read.format("binaryFile").options(**_WAV_READ_OPTIONS).load(folder),
        folder,
    )


def stream_audio_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream existing and newly arriving WAV files, with the same filters and columns as ``read_audio_folder``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_recordings(
        reader.options(maxFileAge=UNLIMITED_FILE_AGE, **_WAV_READ_OPTIONS).load(folder),
        folder,
    )


def audio_folder_query(spark: SparkSession, folder: str) -> str:
    """Return SQL that selects the recordings of ``read_audio_folder``, for use in a persistent view."""
    return f"""SELECT path AS source_path, modificationTime AS modified_time, length AS file_size_bytes,
            content AS file_content
        FROM binaryFile.{quote_identifier(storage.qualify_path(spark, folder))} WHERE {paths.is_wav("path")} AND length > 0"""


def read_audio_table(data_folder: DataFolder, table: Table = RECORDINGS) -> DataFrame:
    """Read a table of recordings, adding a ``row_uri`` for ``row_reader`` if PyArrow supports the file system."""
    df = data_folder.read(table)
    if not _is_directly_readable(
        storage.qualify_path(data_folder.spark, data_folder.path(table))
    ):
        return df
    return df.selectExpr(
        "*", "concat(_metadata.file_path, '#', _metadata.row_index) AS row_uri"
    )


def row_reader():
    """Return a UDF that loads the audio for a ``row_uri``. It reads one row group at a time and caches the last."""

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=16)
        def open_parquet(uri: str) -> tuple[pq.ParquetFile, np.ndarray]:
            file_system, path = FileSystem.from_uri(uri)
            file = pq.ParquetFile(path, filesystem=file_system)
            return file, np.cumsum(
                [
                    0,
                    *(
                        file.metadata.row_group(i).num_rows
                        for i in range(file.num_row_groups)
                    ),
                ]
            )

        @lru_cache(maxsize=1)
        def read_row_group(uri: str, group_index: int) -> pa.ChunkedArray:
            return open_parquet(uri)[0].read_row_group(group_index, ["file_content"])[0]

        def read_row(row_uri: str) -> bytes | None:
            uri, _, row_index = row_uri.rpartition("#")
            group_offsets = open_parquet(uri)[1]
            group_index = (
                int(np.searchsorted(group_offsets, int(row_index), "right")) - 1
            )
            return read_row_group(uri, group_index)[
                int(row_index) - group_offsets[group_index]
            ].as_py()

        for uris in batches:
            audio_by_uri = {
                uri: read_row(uri)
                for uri in sorted(
                    uris.drop_null().to_pylist(), key=lambda uri: (len(uri), uri)
                )
            }
            yield pa.array(
                [audio_by_uri.get(uri) for uri in uris.to_pylist()], pa.binary()
            )

    return arrow_udf(read_batches, "binary").asNondeterministic()


def file_reader(first_bytes: int | None = None):
    """Return a UDF that reads the file at a ``file_uri``, or only its first ``first_bytes`` bytes.

    Missing files yield null. Spark's built-in reader can neither read just a header nor take its
    file list from another table.
    """

    def read_file(uri: str | None) -> bytes | None:
        if uri is None:
            return None
        file_system, path = FileSystem.from_uri(uri)
        try:
            with file_system.open_input_file(path) as file:
                return file.read(first_bytes)
        except FileNotFoundError:
            return None

    def read_batch(uris: pa.Array) -> pa.Array:
        return pa.array(map(read_file, uris.to_pylist()), pa.binary(), size=len(uris))

    return arrow_udf(read_batch, "binary").asNondeterministic()


def _to_recordings(files_df: DataFrame, folder: str) -> DataFrame:
    """Convert binaryFile rows to recordings. Path and time come from ``_metadata`` so that filters prune files."""
    location = storage.qualify_path(files_df.sparkSession, folder)
    depth = location.rstrip("/").count("/") + 1
    visible_df = files_df.filter(
        f"regexp_count(path, '/') = {depth} AND left({paths.filename('path')}, 1) NOT IN ('.', '_')"
    )
    return visible_df.filter("length > 0").selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS source_path",
        "_metadata.file_modification_time AS modified_time",
        "length AS file_size_bytes",
        "content AS file_content",
        *(
            ["_metadata.file_path AS file_uri"]
            if _is_directly_readable(location)
            else []
        ),
    )


def _is_directly_readable(location: str) -> bool:
    try:
        FileSystem.from_uri(quote(location, safe=":/@"))
    except (pa.ArrowException, OSError):
        return False
    return True
