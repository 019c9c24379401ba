"""JDBC database access and SQL queries against warehouse tables."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from importlib.resources.abc import Traversable
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailback.storage.scratch import materialize, scratch_scope

URL_SETTING = "spark.tailback.jdbc.url"

_MAX_ATTEMPTS = 3
_LOAD_ID_LENGTH = 200
# Databases measure text length in code points, UTF-16 units or bytes; this factor covers all three.
_UNITS_PER_CODE_POINT = 4

TextLimits = Mapping[str, int]


@dataclass(frozen=True)
class Database:
    """A JDBC client for the database at ``url``.

    ``options``, including credentials, are passed unchanged to Spark's JDBC source and are never
    persisted or printed. ``connections`` limits how many tasks access the database concurrently.

    Spark commits JDBC writes per task, so rows are first written to a dedicated staging table and
    then copied to the target in one transaction. A write's ``limits`` set the maximum length of
    text columns in code points; those columns are declared as VARCHAR if the table is created.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def read(self, spark: SparkSession, table: str, **options: Any) -> DataFrame:
        """Read a table with predicate pushdown and column pruning."""
        return spark.read.load(format="jdbc", **self._settings(table), **options)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run a query in the database and return its result. Quote column names with ``"``."""
        with closing(self._connect(spark)) as connection:
            return self.read(
                spark, f"({_convert_identifier_quotes(connection, sql)}) answer"
            )

    def append(
        self,
        df: DataFrame,
        table: str,
        limits: TextLimits | None = None,
        load_id: str | None = None,
    ) -> None:
        """Append rows atomically, creating the table if it does not exist.

        A ``load_id`` is recorded in ``<table>_loads`` in the same transaction, so the load is
        applied exactly once, even if a job is interrupted or two jobs run concurrently.
        """
        self._create(df, table, limits, "ignore")
        if load_id is None:
            tracking_statements = []
        elif self._has_load(df.sparkSession, f"{table}_loads", load_id):
            return
        else:
            tracking_statements = [(f"INSERT INTO {table}_loads VALUES (?)", load_id)]
        with self._staged(df, table, limits) as (connection, insert_statement):
            _run_transaction(connection, *tracking_statements, insert_statement)

    def refresh(
        self, df: DataFrame, table: str, limits: TextLimits | None = None
    ) -> None:
        """Atomically replace a table's rows, preserving its definition, indexes and grants."""
        self._create(df, table, limits, "ignore")
        with self._staged(df, table, limits) as (connection, insert_statement):
            _run_transaction(connection, (f"DELETE FROM {table}",), insert_statement)

    def replace(
        self, df: DataFrame, table: str, limits: TextLimits | None = None
    ) -> None:
        """Stage all rows, then recreate the table with the schema of ``df`` and load them."""
        with self._staged(df, table, limits) as (connection, insert_statement):
            self._create(df, table, limits, "overwrite")
            _run_transaction(connection, insert_statement)

    def _create(
        self, df: DataFrame, table: str, limits: TextLimits | None, mode: str
    ) -> None:
        column_types = ", ".join(
            f"`{name}` {_varchar_type(limit)}" for name, limit in (limits or {}).items()
        )
        type_options = {"createTableColumnTypes": column_types} if column_types else {}
        df.limit(0).write.save(
            format="jdbc", mode=mode, **type_options | self._settings(table)
        )

    def _has_load(self, spark: SparkSession, loads_table: str, load_id: str) -> bool:
        with closing(self._connect(spark)) as connection:
            try:
                _run_transaction(
                    connection, (f"SELECT 1 FROM {loads_table} WHERE 1 = 0",)
                )
            except Py4JJavaError:
                key_ddl = f"load_id VARCHAR({_LOAD_ID_LENGTH}) NOT NULL PRIMARY KEY"
                _run_transaction(
                    connection, (f"CREATE TABLE {loads_table} ({key_ddl})",)
                )
        return (
            not self.read(spark, loads_table).where(col("load_id") == load_id).isEmpty()
        )

    @contextmanager
    def _staged(
        self, df: DataFrame, table: str, limits: TextLimits | None
    ) -> Iterator[tuple]:
        """Stage the rows and yield a connection and the statement inserting them into ``table``."""
        staging_table, limits = f"{table}_{uuid4().hex[:8]}", limits or {}
        columns = ", ".join(f'"{name}"' for name in df.columns)
        select_list = ", ".join(
            (
                f'CAST("{name}" AS {_varchar_type(limits[name])})'
                if name in limits
                else f'"{name}"'
            )
            for name in df.columns
        )
        self._create(df, staging_table, None, "error")
        with closing(self._connect(df.sparkSession)) as connection:
            try:
                self._fill(df, staging_table)
                insert_sql = f"INSERT INTO {table} ({columns}) SELECT {select_list} FROM {staging_table}"
                yield connection, (insert_sql,)
            finally:
                _run_transaction(connection, (f"DROP TABLE {staging_table}",))

    def _fill(self, df: DataFrame, staging_table: str) -> None:
        """Write the staging table, retrying if the row count does not match.

        A task lost just after its commit is rerun and writes duplicates. The rows are materialized
        first so they are computed once, across all executors rather than one per connection.
        """
        count_sql = f"SELECT count(*) AS n FROM {staging_table}"
        with scratch_scope():
            df = materialize(df)
            expected_count = df.count()
            for _ in range(_MAX_ATTEMPTS):
                df.write.save(
                    format="jdbc", mode="overwrite", **self._settings(staging_table)
                )
                if self.query(df.sparkSession, count_sql).first()[0] == expected_count:
                    return
        raise RuntimeError(f"Tasks kept repeating rows in {staging_table}")

    def _connect(self, spark: SparkSession):
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _settings(self, table: str) -> dict[str, Any]:
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
            "preferTimestampNTZ": True,
            **self.options,
        }


def _varchar_type(code_points: int) -> str:
    return f"VARCHAR({code_points * _UNITS_PER_CODE_POINT})"


def _convert_identifier_quotes(connection, sql: str) -> str:
    return sql.replace('"', connection.getMetaData().getIdentifierQuoteString().strip())


def _run_transaction(connection, *statements: tuple[str, ...]) -> None:
    """Run statements in one transaction. Each is SQL followed by its string bind parameters."""
    connection.setAutoCommit(False)
    try:
        for sql, *params in statements:
            with closing(
                connection.prepareStatement(_convert_identifier_quotes(connection, sql))
            ) as statement:
                for index, param in enumerate(params, 1):
                    statement.setString(index, param)
                statement.execute()
        connection.commit()
    finally:
        connection.rollback()


def read_warehouse_query(
    spark: SparkSession,
    sql: str | Traversable,
    args: Mapping[str, Any] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run a Spark SQL query given as a string or as the ``Path`` of a file.

    ``:name`` is bound to ``args[name]`` as a parameter and never interpolated. ``{name}`` refers
    to the DataFrame ``tables[name]``, whether Parquet or JDBC; catalog tables need no entry.
    """
    query = sql if isinstance(sql, str) else sql.read_text(encoding="utf-8")
    return spark.sql(query, dict(args or {}), **tables)
