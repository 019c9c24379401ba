"""Write pages to WARC 1.1 archives and read individual records by byte range.

Each record is a separate gzip member, so it can be read using only its offset and length.
"""

import gzip
import hashlib
import itertools
import re
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import datetime
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tailback.llm.rows import map_rows, deduplicate_by_key
from tailback.operators.joins import skew_join
from tailback.session import get_parallelism
from tailback.storage.filesystem import Folder
from tailback.storage.scratch import materialize
from tailback.storage.task_files import TaskFiles

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
DEFAULT_URL = "about:blank"

# Locations of a capture's own record and of the record that stores its payload.
CAPTURE_SCHEMA = (
    "page_id bigint, archive string, offset bigint, length bigint, "
    "payload_archive string, payload_offset bigint, payload_length bigint"
)
CAPTURE_COLUMNS = [column.split()[0] for column in CAPTURE_SCHEMA.split(",")]

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_OFFSET_BUCKET_BYTES = 256 * 1024
_WRITE_RESULT_SCHEMA = "page_id bigint, url string, holder bigint, archive string, offset bigint, length bigint"
_READ_RESULT_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page and return ``url`` and the :data:`CAPTURE_SCHEMA` columns.

    Reads only ``page_id``, ``url`` and ``html``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest id gets the ``response`` record and the
    rest get ``revisit`` records. Null html becomes an empty payload, a missing URL becomes
    ``about:blank``, and whitespace in URLs is percent-encoded. ``captured_at`` is in UTC. Null and
    duplicate ids are handled by :func:`~tailback.llm.rows.deduplicate_by_key`. Empty input produces
    no archives.

    Each task attempt writes its own files, and the result references only successful attempts, so
    a lost executor can leave an orphaned file but never a duplicate or corrupt capture.
    """
    output_path = Folder(pages.sparkSession, folder).path
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        files = TaskFiles()
        for first_row in rows:
            archive = f"{uuid4().hex}.warc.gz"
            with files.create(f"{output_path}/{archive}") as stream:
                for page_id, url, payload, canonical_id in itertools.chain(
                    [first_row], rows
                ):
                    record = _record(page_id, url, payload, canonical_id, captured_at)
                    yield page_id, url, canonical_id, archive, stream.tell(), len(
                        record
                    )
                    stream.write(record)
                    if stream.tell() >= archive_bytes:
                        break

    pages_to_write = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    ).selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "payload",
        "coalesce(holder, page_id) AS holder",
    )
    record_locations = materialize(
        map_rows(pages_to_write, write_partition, _WRITE_RESULT_SCHEMA)
    )
    payload_locations = record_locations.where("holder = page_id").selectExpr(
        "holder",
        *[f"{name} AS payload_{name}" for name in ("archive", "offset", "length")],
    )
    return skew_join(record_locations, payload_locations, ["holder"]).select(
        "url", *CAPTURE_COLUMNS
    )


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read the WARC record for each :data:`CAPTURE_SCHEMA` row.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``, all read from the
    archives. A revisit gets the payload of the record it refers to. A corrupt record or a digest
    mismatch fails the job.
    """
    spark = captures.sparkSession
    input_path = Folder(spark, folder).path

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        with _RecordReader(input_path) as record_reader, _RecordReader(
            input_path
        ) as payload_reader:
            for row in rows:
                headers, payload = record_reader.at(*row[:3])
                refers_to = headers.get("WARC-Refers-To")
                if refers_to:
                    _, payload = payload_reader.at(*row[3:])
                if headers["WARC-Payload-Digest"] != _payload_digest(payload):
                    raise ValueError(
                        f"{row[0]} at {row[1]}: the payload has another digest"
                    )
                yield (
                    _parse_page_id(headers["WARC-Record-ID"]),
                    headers["WARC-Target-URI"],
                    headers["WARC-Type"],
                    _parse_page_id(refers_to) if refers_to else None,
                    payload,
                )

    sorted_captures = (
        captures.select(CAPTURE_COLUMNS[1:])
        .repartition(
            get_parallelism(spark),
            "archive",
            expr(f"offset div {_OFFSET_BUCKET_BYTES}"),
        )
        .sortWithinPartitions("archive", "offset")
    )
    return map_rows(sorted_captures, read_partition, _READ_RESULT_SCHEMA)


class _RecordReader(ExitStack):
    """Byte-range reader that keeps the current archive open and caches the last record."""

    def __init__(self, folder: str) -> None:
        super().__init__()
        self._folder, self._files = folder, TaskFiles()
        self._archive = self._stream = self._offset = self._record = None

    def at(
        self, archive: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        if archive != self._archive:
            self.close()
            self._stream = self.enter_context(
                self._files.open(f"{self._folder}/{archive}")
            )
            self._archive, self._offset = archive, None
        if offset != self._offset:
            self._offset, self._record = offset, _parse_record(
                self._stream.read_at(length, offset)
            )
        return self._record


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page's ``page_id`` to ``holder``, the smallest id with that payload."""
    eligible_pages = pages.where(F.length("payload") >= min_bytes)
    digests = materialize(
        eligible_pages.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    canonical_ids = digests.groupBy("digest").agg(
        F.min("page_id").alias("holder"), count("*").alias("n")
    )
    duplicates = skew_join(digests, canonical_ids.where("n > 1"), ["digest"])
    return duplicates.where("page_id != holder").select("page_id", "holder")


def _record(
    page_id: int,
    url: str | None,
    payload: bytes,
    canonical_id: int,
    captured_at: datetime,
) -> bytes:
    id_template = f"<urn:capture:{captured_at:%Y%m%d%H%M%S}:{{}}>"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if canonical_id == page_id else b""
    )
    headers = {
        "WARC-Type": "response" if canonical_id == page_id else "revisit",
        "WARC-Record-ID": id_template.format(page_id),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or DEFAULT_URL
        ),
        "WARC-Payload-Digest": _payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if canonical_id != page_id:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": id_template.format(canonical_id),
        }
    return gzip.compress(
        _encode_headers("WARC/1.1", headers) + block + b"\r\n\r\n",
        compresslevel=4,
        mtime=0,
    )


def _encode_headers(first_line: str, headers: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC headers and HTTP response body."""
    header_bytes, _, rest = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError("Not one whole WARC record")
    return headers, rest[:length].partition(b"\r\n\r\n")[2]


def _payload_digest(payload: bytes) -> str:
    return f"sha256:{hashlib.sha256(payload).hexdigest()}"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.removesuffix(">").rpartition(":")[2])
