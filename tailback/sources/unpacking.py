"""Executor-side helpers for converting files to rows."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa

# Exceptions the standard library raises for a corrupt archive.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ROWS_PER_BATCH = 8192
_CHUNK_BYTES = 1024 * 1024


class UnusableFileError(Exception):
    """No records can be read from the file; the message is its status code."""


class StorageError(Exception):
    """A possibly transient read failure, which must fail the task rather than reject the file."""


class StorageStream(io.RawIOBase):
    """A seekable stream whose read failures are distinct from :data:`CORRUPT_ARCHIVE_ERRORS`."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("The position lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        try:
            chunk = self._file.read_at(
                min(len(buffer), self._size - self._position), self._position
            )
        except CORRUPT_ARCHIVE_ERRORS as error:
            raise StorageError(str(error)) from error
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)


def iter_member_chunks(archive: BinaryIO, member: str) -> Iterator[bytes]:
    """Yield a ZIP archive member in chunks. Corruption may not be detected until the end."""
    try:
        with zipfile.ZipFile(archive) as zip_file, zip_file.open(member) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk
    except KeyError as error:
        raise UnusableFileError("no_member") from error
    except CORRUPT_ARCHIVE_ERRORS as error:
        raise UnusableFileError("not_zip") from error


def to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow batches with a bounded row count, regardless of source file size."""
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)
