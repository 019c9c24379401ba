"""Versioned tables with atomic commits and idempotent loads.

Spark's own ``overwrite`` deletes before it writes, and its ``append`` can leave partial output.
Here every write goes to a new folder and is committed by a small version file listing the table's
folders. Failed writes are never visible, readers get snapshot isolation, and no file is modified
or deleted. Concurrent writers are not supported.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tailback.storage.filesystem import Folder, escape_glob

_PARTITION_COLUMN = "partition"


@dataclass(frozen=True)
class Part:
    """A data folder. If ``partition`` is None, it may contain rows from any partition."""

    path: str
    partition: str | None = None
    load_id: str | None = None


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, its data folders and the load ids committed so far."""

    number: int = 0
    columns: dict | None = None
    parts: list[Part] = field(default_factory=list)
    load_ids: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType | None:
        return StructType.fromJson(self.columns) if self.columns else None


class Table:
    """A versioned table stored in a folder and created on first write.

    ``partition_by`` is a low-cardinality SQL expression returning short, non-null strings.
    ``gather`` rebalances before writing to produce well-sized files and split skewed partitions.
    Writes with a ``load_id`` are idempotent: repeating a committed load is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        gather: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition_by = partition_by
        self._file_format = file_format
        self._gather = gather

    def version(self) -> Version:
        """Return the current snapshot, or version 0 if nothing has been committed."""
        if not (number := self._last_number()):
            return Version()
        metadata = json.loads(self.folder.read_text(_version_file(number)))
        return Version(
            **{**metadata, "parts": [Part(**part) for part in metadata["parts"]]}
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def has_load(self, load_id: str) -> bool:
        return load_id in self.version().load_ids

    def partitions(self) -> Counter[str | None]:
        """Return the number of data folders in each partition."""
        return Counter(part.partition for part in self.version().parts)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the folders that may contain the given partitions."""
        current = self.version()
        return self._read(current, _prune_parts(current.parts, partitions))

    def read_load(self, *load_ids: str) -> DataFrame:
        """Read the rows added by the given loads, excluding any that have since been rewritten."""
        current = self.version()
        return self._read(
            current, [part for part in current.parts if part.load_id in load_ids]
        )

    def adopt(self, path: str, schema: StructType) -> None:
        """Initialize the table from existing files, which are read in place and never modified."""
        self._commit(Version(), schema, [Part(Folder(self.spark, path).path)])

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows atomically."""
        current = self.version()
        self._store(current, current.schema, current.parts, df, load_id)

    def refresh(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite all rows, preserving the table's schema."""
        current = self.version()
        self._store(current, current.schema, [], df, load_id)

    def replace(self, df: DataFrame) -> None:
        """Overwrite both the table's data and its schema."""
        self._store(self.version(), None, [], df, None)

    def prepare(self, df: DataFrame) -> tuple[list[Part], DataFrame]:
        """Stage rows in the table's layout and schema; return the parts and a DataFrame over them.

        Staged rows are not visible in the table until :meth:`rewrite` commits those parts.
        """
        current = self.version()
        parts = self._write(df.to(self._read(current, []).schema), None)
        return parts, self._read(current, parts)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        staged_parts: Collection[Part] = (),
    ) -> None:
        """Overwrite ``read(partitions)`` with its ``transform`` result, keeping all other folders.

        ``staged_parts`` from :meth:`prepare` become visible in the same commit.
        """
        current = self.version()
        affected = _prune_parts(current.parts, partitions)
        others = [part for part in current.parts if part not in affected] + list(
            staged_parts
        )
        self._store(
            current,
            current.schema,
            others,
            transform(self._read(current, affected)),
            None,
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and failed writes, for retention cleanup."""
        used = [f"{part.path}/" for part in self.version().parts]
        data_paths = [
            self.folder.child("data", name) for name in self.folder.names("data")
        ]
        return [
            path
            for path in data_paths
            if not any(p.startswith(f"{path}/") for p in used)
        ]

    def _last_number(self) -> int:
        """Find the latest version by exponential search; contiguous numbering avoids a listing."""
        latest, step = 0, 1
        while step:
            if self.folder.exists(_version_file(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        return latest

    def _read(self, version: Version, parts: list[Part]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        reader = self.spark.read.schema(version.schema).format(self._file_format)
        return reader.load([escape_glob(part.path) for part in parts])

    def _store(
        self,
        current: Version,
        schema: StructType | None,
        retained_parts: list[Part],
        df: DataFrame,
        load_id: str | None,
    ) -> None:
        if load_id in current.load_ids:
            return
        if schema is not None and schema.simpleString() != df.schema.simpleString():
            df = df.select(
                *[df[column.name].cast(column.dataType) for column in schema]
            )
        self._commit(
            current, df.schema, retained_parts + self._write(df, load_id), load_id
        )

    def _write(self, df: DataFrame, load_id: str | None) -> list[Part]:
        relative_path = f"data/{uuid4().hex}"
        path = self.folder.child(relative_path)
        if self._partition_by is None:
            df.write.save(path, self._file_format)
            return [Part(path, None, load_id)]
        keyed_df = df.withColumn(_PARTITION_COLUMN, expr(self._partition_by))
        output_df = (
            keyed_df.hint("rebalance", _PARTITION_COLUMN) if self._gather else keyed_df
        )
        output_df.write.save(path, self._file_format, partitionBy=_PARTITION_COLUMN)
        prefix = f"{_PARTITION_COLUMN}="
        return [
            Part(f"{path}/{child}", child.removeprefix(prefix), load_id)
            for child in self.folder.names(relative_path)
            if child.startswith(prefix)
        ]

    def _commit(
        self,
        current: Version,
        schema: StructType,
        parts: list[Part],
        load_id: str | None = None,
    ) -> None:
        load_ids = [*current.load_ids, load_id] if load_id else current.load_ids
        next_version = Version(current.number + 1, schema.jsonValue(), parts, load_ids)
        temp_file = f"draft-{uuid4().hex}.json"
        self.folder.write_text(temp_file, json.dumps(asdict(next_version)))
        self.folder.publish(temp_file, _version_file(next_version.number))


def _version_file(number: int) -> str:
    return f"versions/{number:012d}.json"


def _prune_parts(parts: list[Part], partitions: Collection[str] | None) -> list[Part]:
    if partitions is None:
        return parts
    return [
        part for part in parts if part.partition is None or part.partition in partitions
    ]
