"""Helpers for building small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests import builders

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row key content start end length lines spans words tokens size score rank count piece offset
    verdict mixture sections payload holder block component_id n_lines sequence_id all
""".split()


def frame(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a DataFrame from the rows, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    struct = StructType.fromDDL(schema)
    df = builders.make_df(spark, [dict(zip(struct.names, row)) for row in rows], struct)
    return df.coalesce(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def sample(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def random_words(
    rng: random.Random, count: int, alphabet: str = ascii_lowercase + "é"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def random_text(rng: random.Random, count: int, *alphabet: str) -> str:
    return " ".join(random_words(rng, count, *alphabet))


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Add null and blank texts, a null ID, a duplicate row and an ID with conflicting texts."""
    edge_cases = [(-3, None), (-2, ""), (-1, " \n\t"), (None, rows[0][1]), rows[-1]]
    return [
        *rows,
        *edge_cases,
        (2**62, "one text"),
        (2**62, "another text"),
        (2**62, None),
    ]


def texts_by_id(rows: list[tuple]) -> dict:
    """Map each non-null ID to its maximum text (nulls sort first), ordered by ID."""
    rows_with_id = [row for row in rows if row[0] is not None]
    return dict(
        sorted(rows_with_id, key=lambda row: (row[0], row[1] is not None, row[1] or ""))
    )
