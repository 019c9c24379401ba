"""A table with one row per key, optimized for small batches of upserts."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tailback.storage.table import Table

TOMBSTONE_COLUMN = "removed"


class KeyedTable:
    """A merge-on-read table: changes are appended and reads return the latest row per key.

    Each batch writes only its changed rows. A partition is compacted once it holds more than
    ``fold_after`` batches, which keeps reads cheap as well. ``partition_by`` must be derived from
    the keys alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        fold_after: int = 32,
    ) -> None:
        self._changes = Table(spark, path, partition_by, gather=True)
        self._keys = list(keys)
        self._fold_after = fold_after

    def exists(self) -> bool:
        return self._changes.exists()

    def has_load(self, load_id: str) -> bool:
        return self._changes.has_load(load_id)

    def partitions(self) -> Collection[str]:
        return self._changes.partitions().keys()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to the given partitions."""
        return self._current(self._changes.read(partitions)).drop(
            "sequence", TOMBSTONE_COLUMN
        )

    def upsert(self, df: DataFrame, load_id: str) -> None:
        """Upsert one row per key, once per ``load_id``. A true ``removed`` flag deletes the key."""
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        sequence = lit(self._changes.version().number)
        self._changes.append(df.withColumn("sequence", sequence), load_id)
        partitions_to_compact = [
            name
            for name, count in self._changes.partitions().items()
            if count > self._fold_after
        ]
        if partitions_to_compact:
            self._changes.rewrite(partitions_to_compact, self._current)

    def _current(self, changes_df: DataFrame) -> DataFrame:
        values = struct(
            *[name for name in changes_df.columns if name not in self._keys]
        )
        return (
            changes_df.groupBy(*self._keys)
            .agg(max_by(values, "sequence").alias("row"))
            .select(*self._keys, "row.*")
            .where(~col(TOMBSTONE_COLUMN))
        )
