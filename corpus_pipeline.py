"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages but the last return the ``documents`` schema.

Edge cases are handled by each stage's operator. Extra columns are dropped, texts are never
truncated, and empty input yields empty output. The first stage drops null or empty texts; later
stages pass them through when run on their own. From the second stage on, rows with a null id are
dropped and rows are deduplicated by id, keeping the one whose text sorts last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tailback.llm.decontamination import drop_contaminated
from tailback.llm.jaccard import drop_near_duplicates
from tailback.llm.language import fit_languages, identify_languages
from tailback.llm.line_dedup import remove_repeated_lines
from tailback.llm.plans import build_packing_manifest, read_table
from tailback.storage.scratch import frees_scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SHARE = 0.5
# Well below 0.5, because a language profile trained on little data fits even clean text poorly.
MIN_LANGUAGE_FIT = 0.2


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least half in one language, using a model fit on labelled rows.

    Missing labels are filled with the prediction. Drops texts with no letters and texts that match
    no trained language, such as random letters or an unknown script. If no document is labelled,
    all are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return (
        identify_languages(docs, fit_languages(docs), least_fit=MIN_LANGUAGE_FIT)
        .where(col("score") >= MIN_LANGUAGE_SHARE)
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences and drop documents that lose all their lines."""
    return (
        remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
        .where("n_removed_lines = 0 OR n_removed_lines < n_lines")
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_repeated_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = frees_scratch(stage)(spark, docs, sf_dir)
    return docs
