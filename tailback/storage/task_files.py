"""Reading and writing files on a shared file system from inside a task."""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem

_TEMP_FOLDER = "_drafts"


class TaskFiles:
    """Opens locations as Hadoop writes them, that is, with a scheme and without escapes."""

    def __init__(self) -> None:
        self._file_systems: dict[str, tuple[FileSystem, str]] = {}

    def exists(self, location: str) -> bool:
        file_system, path = self._resolve(location)
        return file_system.get_file_info(path).is_file

    def files_in(self, location: str) -> list[FileInfo]:
        """Every file that lies directly in a folder."""
        file_system, path = self._resolve(location)
        return [
            entry
            for entry in file_system.get_file_info(FileSelector(path))
            if entry.is_file
        ]

    def open(self, location: str) -> pa.NativeFile:
        """A seekable stream; its ``read_at`` fetches one range of bytes."""
        file_system, path = self._resolve(location)
        return file_system.open_input_file(path)

    def read(self, location: str) -> bytes:
        with self.open(location) as stream:
            return stream.read()

    @contextmanager
    def create(self, location: str, root: str | None = None) -> Iterator[pa.NativeFile]:
        """A stream whose bytes appear at ``location`` whole or not at all.

        The draft waits beside that location, or in a ``root`` folder that many locations share.
        """
        file_system, path = self._resolve(location)
        folder = posixpath.dirname(path)
        drafts = posixpath.join(
            self._resolve(root)[1] if root else folder, _TEMP_FOLDER
        )
        file_system.create_dir(drafts)
        if root:
            file_system.create_dir(folder)
        draft = posixpath.join(drafts, uuid4().hex)
        with file_system.open_output_stream(draft, compression=None) as stream:
            yield stream
        file_system.move(draft, path)

    def write(self, location: str, content: bytes) -> None:
        with self.create(location) as stream:
            stream.write(content)

    def _resolve(self, location: str) -> tuple[FileSystem, str]:
        scheme, host, path = re.fullmatch(
            r"(?s)([^:/]+):(?://([^/]*))?(/.*)", location
        ).groups()
        if scheme == "file":
            return LocalFileSystem(), path
        root = f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
        if root not in self._file_systems:
            self._file_systems[root] = FileSystem.from_uri(root)
        file_system, base = self._file_systems[root]
        return file_system, base.rstrip("/") + path
