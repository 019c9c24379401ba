"""Scratch directories and tables for a single plan run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailback.schemas import WIDE
from tailback.sources.database import URL_SETTING, Database
from tailback.sources.dataset import Dataset
from tailback.sources.files import list_files, restore_files
from tailback.storage.scratch import create_scratch_folder
from tailback.storage.table import Table
from tailback.storage.warehouse import Warehouse


class Workspace:
    """A new shared scratch directory for the outputs of a run on the dataset ``data``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.folder = create_scratch_folder(spark, "run")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def warehouse(self) -> Warehouse:
        """Create a warehouse seeded with the dataset's ``wide_facts``."""
        warehouse = Warehouse(self.spark, self.path("warehouse"))
        warehouse.facts.adopt(self.data.path("wide_facts"), WIDE)
        return warehouse

    def unpack(self, table_name: str, suffix: str = "") -> str:
        """Extract the files stored in a dataset table and return the output directory."""
        files_df = getattr(self.data, table_name).where(
            col("file_name").endswith(suffix)
        )
        return restore_files(files_df, self.path(table_name))

    def files(self, table_name: str, suffix: str = "") -> DataFrame:
        """Extract a table's files with :meth:`unpack` and list them."""
        return list_files(self.spark, self.unpack(table_name, suffix))

    def database(self) -> Database:
        """Return the configured database, falling back to a new embedded one in local mode.

        An embedded database is only visible to its own process, so clusters must set the URL.
        """
        url = self.spark.conf.get(URL_SETTING, None)
        if url:
            return Database(url)
        master = self.spark.sparkContext.master
        if master.partition("[")[0] != "local" or not self.folder.startswith("file:"):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        database_dir = self.path("database").removeprefix("file:")
        return Database(f"jdbc:derby:{database_dir};create=true", connections=2)
