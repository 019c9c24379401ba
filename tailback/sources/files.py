"""Represent sets of files as DataFrames.

The readers in this package take a DataFrame with a ``file_name`` and either the file's ``content``
or its ``path`` and ``size``. Passing paths lets a job filter and shuffle files without reading
their contents, and lets a task stream a file that is too large to fit in a single value.
"""

import hashlib
import io
import re
import shutil
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from tailback.session import get_parallelism
from tailback.sources.unpacking import (
    StorageStream,
    UnusableFileError,
    iter_member_chunks,
)
from tailback.storage.filesystem import Folder, escape_glob
from tailback.storage.scratch import create_scratch_folder
from tailback.storage.task_files import TaskFiles

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)
_FILES_PER_TASK = 256
_BUFFER_BYTES = 1024 * 1024

# Spark's readers may silently skip other paths, treat them as compressed or reject them.
_PLAIN_CSV_PATH_PATTERN = r"/[^._/:][^/:]*\.csv\z"

# Marks a name that was percent-encoded so that the file is not hidden and stays inside its folder.
_ENCODED_NAME_PREFIX = "%%"
_PLAIN_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9 ._()+=,'-]*"


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """List the files in a folder whose names end in ``suffix``.

    Queries the file system directly, because Spark's sources skip empty files and names that
    begin with ``.`` or ``_``.
    """
    source_folder = Folder(spark, folder)
    entries = TaskFiles().files_in(source_folder.path)
    mtimes_ms = [(entry.mtime_ns or 0) // 1_000_000 for entry in entries]
    listing = {
        "path": pa.array(
            [source_folder.child(entry.base_name) for entry in entries], pa.string()
        ),
        "modificationTime": pa.array(mtimes_ms, pa.timestamp("ms", "UTC")),
        "length": pa.array([entry.size for entry in entries], pa.int64()),
    }
    return _filter_by_suffix(spark.createDataFrame(pa.table(listing)), suffix)


def empty_listing(spark: SparkSession) -> DataFrame:
    """Return an empty file listing."""
    return _filter_by_suffix(spark.read.format("binaryFile").load([]), "")


def watch_files(
    spark: SparkSession,
    folder: str,
    suffix: str = "",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a stream that emits each path visible to Spark's sources once; see :func:`list_files`.

    By default Spark ignores files over a week older than the newest, which could drop late files.
    """
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _filter_by_suffix(reader.load(escape_glob(folder)), suffix)


def repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Repartition a listing by file count, since its size in bytes understates the work."""
    file_count = listing_df.count()
    num_partitions = max(
        min(file_count, get_parallelism(listing_df.sparkSession)),
        file_count // _FILES_PER_TASK,
        1,
    )
    return listing_df.repartition(num_partitions)


def read_stored_files(files_df: DataFrame, suffix: str = "") -> DataFrame:
    """Select files stored as ``content``, repartitioned because unpacking expands the data."""
    matching_df = files_df.where(col("file_name").endswith(suffix)).select(
        "file_name", "content"
    )
    return matching_df.repartition(get_parallelism(files_df.sparkSession), "file_name")


def restore_files(files_df: DataFrame, folder: str) -> str:
    """Write the ``file_name`` and ``content`` rows of a table as files, from the executors.

    Each file is written atomically, and existing files are skipped.
    """
    target = Folder(files_df.sparkSession, folder)
    target.create()
    target_path = target.path

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_files = TaskFiles()
        for file in _rows(batches):
            path = f"{target_path}/{_encode_file_name(file['file_name'])}"
            if not task_files.exists(path):
                task_files.write(path, file["content"])
        yield from ()

    write_df = as_sources(files_df).mapInArrow(write_partition, "file_name string")
    write_df.write.save(format="noop", mode="append")
    return target_path


def resolve_readable_paths(files_df: DataFrame, member: str | None = None) -> pa.Table:
    """Return a Spark-readable ``path``, or an error status in ``problem``, for each ``file_name``.

    The executors copy an archive's ``member``, stored content and files with unusual names to
    scratch space. Like any file listing that Spark scans, the result is held on the driver.
    """
    scratch_path = create_scratch_folder(files_df.sparkSession, "files")

    def copy_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_files = TaskFiles()
        for batch in batches:
            results = [
                _copy_or_extract(*file, member, task_files, scratch_path)
                for file in open_files([batch])
            ]
            paths, errors = (pa.array(column, pa.string()) for column in zip(*results))
            yield pa.record_batch(
                {"file_name": batch[0], "path": paths, "problem": errors}
            )

    sources_df = as_sources(files_df)
    is_plain_csv = col("path").rlike(_PLAIN_CSV_PATH_PATTERN).eqNullSafe(True)
    read_in_place = is_plain_csv & lit(member is None)
    schema = "file_name string, path string, problem string"
    copied_df = sources_df.where(~read_in_place).mapInArrow(copy_partition, schema)
    return copied_df.union(
        sources_df.where(read_in_place).selectExpr("file_name", "path", "NULL")
    ).toArrow()


def as_sources(files_df: DataFrame) -> DataFrame:
    """Normalize listed or stored files to ``file_name``, ``path``, ``content`` and ``size``."""
    if "content" not in files_df.columns:
        return files_df.selectExpr(
            "file_name", "path", "binary(NULL) AS content", "size"
        )
    return files_df.selectExpr(
        "file_name",
        "string(NULL) AS path",
        "binary(content) AS content",
        "bigint(octet_length(content)) AS size",
    )


def as_listing(binary_files_df: DataFrame, file_name: Column) -> DataFrame:
    """Select ``file_name``, ``path``, ``size`` and ``modified`` from Spark's binary file source."""
    return binary_files_df.withColumn("file_name", file_name).selectExpr(
        "file_name", "path", "length AS size", "modificationTime AS modified"
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, leaving ``+`` unchanged."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def open_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, BinaryIO]]:
    """Yield each :func:`as_sources` row with a seekable stream, for use inside a task.

    Each stream stays open only until the next row is requested.
    """
    task_files = TaskFiles()
    for file in _rows(batches):
        content = file["content"]
        with (
            task_files.open(file["path"])
            if content is None
            else pa.BufferReader(content)
        ) as stream:
            yield file, io.BufferedReader(StorageStream(stream), _BUFFER_BYTES)


def _copy_or_extract(
    file: dict, stream: BinaryIO, member: str | None, task_files: TaskFiles, folder: str
) -> tuple[str | None, str | None]:
    """Copy a file or extract its ``member`` into ``folder``, returning ``(path, error)``.

    The output is published only if extraction completes, so a corrupt archive yields no records.
    """
    name = hashlib.sha256(repr((file["file_name"], file["path"])).encode()).hexdigest()
    try:
        with task_files.create(f"{folder}/{name}") as output:
            if member is None:
                shutil.copyfileobj(stream, output)
            else:
                output.writelines(iter_member_chunks(stream, member))
    except UnusableFileError as error:
        return None, str(error)
    return f"{folder}/{name}", None


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def _encode_file_name(file_name: str) -> str:
    if re.fullmatch(_PLAIN_NAME_PATTERN, file_name):
        return file_name
    return _ENCODED_NAME_PREFIX + quote(file_name, safe="")


def _filter_by_suffix(listing_df: DataFrame, suffix: str) -> DataFrame:
    name = substring_index("path", "/", -1)
    encoded_name = when(
        name.startswith(_ENCODED_NAME_PREFIX),
        substr(name, lit(len(_ENCODED_NAME_PREFIX) + 1)),
    )
    files_df = as_listing(listing_df, coalesce(percent_decode(encoded_name), name))
    return files_df.where(col("file_name").endswith(suffix))
