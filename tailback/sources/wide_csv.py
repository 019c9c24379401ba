"""Read and write the 46-column wide CSV files staged for loading into a warehouse."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, struct, to_csv, when

from tailback.functions.fields import strip_offset_sql
from tailback.operators.conform import format_local_times, format_utc_times
from tailback.operators.scoring import ENDPOINTS
from tailback.schemas import STAGED, TIME, header
from tailback.session import batched_listing, batched_reading
from tailback.sources.csv_scan import CsvScan, scan_exact
from tailback.sources.files import as_listing, empty_listing, percent_decode
from tailback.storage.filesystem import Folder
from tailback.storage.scratch import materialize
from tailback.storage.task_files import TaskFiles

# Spark's folder name for an empty partition value, and the characters it escapes in other values.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_wide_csv(wide_df: DataFrame, path: str) -> None:
    """Write wide rows to a new folder as CSV, partitioned by ``source_name``.

    Each source gets a subfolder. Tasks write the rows they already hold, so there is no shuffle
    and a large source is split across tasks. The output is complete once ``_SUCCESS`` exists.

    Spark formats the lines and each task commits its own files; a retried task reuses the same
    names. Spark's partitioned writer would commit partitions sequentially, and on a mounted file
    system it may spawn several processes per partition just to set permissions.
    """
    target = Folder(wide_df.sparkSession, path)
    if target.exists():
        raise FileExistsError(target.path)
    target.create()
    root = target.path
    header_line = ",".join(map(header, STAGED.names))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_files = TaskFiles()
        partition_id = TaskContext.get().partitionId()
        for index, (partition_dir, chunks) in enumerate(
            groupby(_iter_source_chunks(batches), itemgetter(0))
        ):
            with task_files.create(
                f"{root}/{partition_dir}/part-{partition_id:05d}-{index}.csv", root
            ) as stream:
                stream.write(f"{header_line}\n".encode())
                stream.writelines(chunk for _, chunk in chunks)
        yield from ()

    formatted_df = format_utc_times(
        format_local_times(wide_df.sortWithinPartitions("source_name"))
    )
    line = concat(to_csv(struct(*STAGED.names), _CSV_OPTIONS), lit("\n"))
    lines_df = formatted_df.select(
        col("source_name").cast("string"), line.cast("binary").alias("line")
    )
    lines_df.mapInArrow(write_partition, "source_name string").write.save(
        format="noop", mode="append"
    )
    target.write_text("_SUCCESS", "")


def list_wide_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the files :func:`write_wide_csv` wrote to ``paths``; ``file_name`` holds the source."""
    if not paths:
        return empty_listing(spark)
    with batched_listing(spark):
        listing_df = spark.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        )
    escaped_name = regexp_extract("path", r"/source_name=([^/]*)/[^/]*\z", 1)
    source_name = when(escaped_name == _DEFAULT_PARTITION_NAME, "").otherwise(
        percent_decode(escaped_name)
    )
    with batched_reading(spark):
        return materialize(as_listing(listing_df, source_name))


def read_wide_csv(files_df: DataFrame) -> CsvScan:
    """Read staged CSV. Timestamps stay strings, but an invalid one marks its record malformed."""
    checks = {}
    for endpoint in ENDPOINTS:
        checks[f"{endpoint}_date_utc"] = (f"{endpoint}_date_utc", TIME)
        checks[f"{endpoint}_date_et"] = (strip_offset_sql(f"{endpoint}_date_et"), TIME)
    return scan_exact(files_df, STAGED, checks=checks)


def _iter_source_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield the partition folder name and concatenated CSV lines for each source in each batch."""
    for batch in batches:
        rows = zip(batch["source_name"].to_pylist(), batch["line"].to_pylist())
        for source_name, lines in groupby(rows, itemgetter(0)):
            escaped_name = _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}",
                source_name or _DEFAULT_PARTITION_NAME,
            )
            yield f"source_name={escaped_name}", b"".join(line for _, line in lines)
