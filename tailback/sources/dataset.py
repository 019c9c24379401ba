"""Input tables, each stored as a Parquet file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailback import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "occurrences": schemas.OCCURRENCES,
    "occurrence_labels": schemas.OCCURRENCE_LABELS,
    "wide_facts": schemas.WIDE,
    "segment_map": schemas.SEGMENT_MAP,
    "segment_geometry": schemas.SEGMENT_GEOMETRY,
    "corridors": schemas.CORRIDORS,
    "report_requests": schemas.REPORT_REQUESTS,
    "landed_files": schemas.LANDED_FILES,
    "label_files": schemas.TEXT_FILES,
    "staged_files": schemas.TEXT_FILES,
    "workbooks": schemas.BINARY_FILES,
    "json_batches": schemas.JSON_BATCHES,
}


@dataclass(frozen=True)
class Dataset:
    """A folder of ``<table>.parquet`` inputs, read through attributes such as ``data.occurrences``.

    Schemas are explicit, so opening a table does not trigger a Spark job.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise AttributeError(table)
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))
