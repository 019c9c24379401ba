"""Track which files in a folder a job has processed, and the result for each."""

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tailback.storage.table import Table


@dataclass(frozen=True)
class Batch:
    """Files that are processed together. All writes for the batch use its ``load_id``."""

    load_id: str
    files: DataFrame


class Ledger:
    """Treats a folder as a work queue without moving or deleting its files.

    Pending files are claimed as a batch, processed, and then marked complete with a receipt. An
    interrupted job gets the same batch with the same load ID on restart, so completed writes are
    not repeated. A rejected file is retried when it is modified.

    A file name identifies one delivery. Reloading an accepted file after it is modified would
    duplicate its rows, so it gets a receipt with the status ``changed`` instead. To load it, land
    it under a new name.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.receipts = Table(spark, f"{path}/receipts")
        self.quarantine = Table(spark, f"{path}/quarantine")
        self._claims = Table(spark, f"{path}/claims")

    def not_accepted(self, files_df: DataFrame) -> DataFrame:
        """Return the rows whose ``file_name`` has no receipt with the status ``ok``."""
        if not self.receipts.exists():
            return files_df
        return files_df.join(self._accepted(), "file_name", "left_anti")

    def waiting(self, files_df: DataFrame) -> DataFrame:
        """Return the pending files that the next batch would claim."""
        if not self._claims.exists():
            return files_df
        claimed_df = self._claims.read().select("path", "modified")
        return files_df.join(claimed_df, ["path", "modified"], "left_anti")

    def claim(self, files_df: DataFrame, load_id: str) -> Batch:
        """Claim the pending files as a batch. Reusing a ``load_id`` returns the same files."""
        self._claims.append(self.waiting(files_df), load_id)
        return Batch(load_id, self.not_accepted(self._claims.read_load(load_id)))

    def batches(self, files_df: DataFrame) -> Iterator[Batch]:
        """Yield any unfinished batches, then a new batch of the files that are still pending.

        Call :meth:`retire` for each batch before requesting the next. The very first batch is
        yielded even if it is empty, so that the job creates its tables.
        """
        completed_load_ids = set(self.receipts.version().load_ids)
        for load_id in self._claims.version().load_ids:
            if load_id not in completed_load_ids:
                remaining_df = files_df.join(
                    self._claims.read_load(load_id), "path", "left_semi"
                )
                yield Batch(load_id, self.not_accepted(remaining_df))
        if not self.receipts.exists() or not self.waiting(files_df).isEmpty():
            yield self.claim(files_df, f"files-{uuid4().hex}")

    def retire(self, load_id: str, receipts_df: DataFrame) -> None:
        """Mark a batch as complete, with one receipt per file. Call this after all other writes."""
        if self.receipts.exists():
            already_accepted_df = self._claims.read_load(load_id).join(
                self._accepted(), "file_name", "left_semi"
            )
            changed_df = already_accepted_df.selectExpr(
                "file_name", "'changed' AS status"
            ).distinct()
            receipts_df = receipts_df.unionByName(changed_df, allowMissingColumns=True)
        self.receipts.append(receipts_df, load_id)

    def _accepted(self) -> DataFrame:
        return self.receipts.read().where("status = 'ok'").select("file_name")
