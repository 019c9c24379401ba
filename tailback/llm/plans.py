"""``plan(spark, data_dir)`` entry points that run corpus operators on a folder of Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tailback.llm.capture_index import build_capture_index, find_urls
from tailback.llm.chat import (
    compile_chat_template,
    digest_conversations,
    format_conversations,
    parse_conversations,
)
from tailback.llm.decontamination import flag_contamination
from tailback.llm.jaccard import similarity_components
from tailback.llm.language import fit_languages, identify_languages
from tailback.llm.line_dedup import remove_repeated_lines
from tailback.llm.packing import tokenize_and_split, pack_pieces
from tailback.llm.suffix_dedup import remove_repeated_strings
from tailback.llm.token_counts import attribute_tokens, split_sections
from tailback.llm.tokenizer import ByteTokenizer
from tailback.llm.vector_search import (
    build_vector_index,
    search_vector_index,
    quantize_embedding,
)
from tailback.llm.warc import read_captures, write_archives
from tailback.storage.scratch import create_scratch_folder

# Fixed capture time, since the pages table has no crawl timestamp.
CAPTURED_AT = datetime(2024, 1, 1)
END_OF_DOCUMENT = 0
EMBEDDING_SCALE = 64
NEIGHBOURS = 20
QUERY_STRIDE = 20

# DuckDB SQL equivalent of find_nearest_vectors. Assumes all vectors have the same dimension.
NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({EMBEDDING_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= {NEIGHBOURS}
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and return its record metadata."""
    scratch_dir = create_scratch_folder(spark, "crawl")
    archive_dir = f"{scratch_dir}/archives"
    index_dir = f"{scratch_dir}/index"
    pages = read_table(spark, data_dir, "pages")
    build_capture_index(write_archives(pages, archive_dir, CAPTURED_AT), index_dir)
    return read_captures(find_urls(pages, index_dir), archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return flag_contamination(documents, benchmark)


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with 25% of documents held out, then predict every document's languages."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "crc32(string(doc_id)) % 4 <=> 2 AS held_out", "text", "lang"
    )
    model = fit_languages(documents.where("NOT held_out"))
    return identify_languages(documents.drop("lang"), model).drop("text")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sequences of three or more consecutive lines that occur earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def count_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's title, lead, body and footer."""
    documents = read_table(spark, data_dir, "documents")
    counts = attribute_tokens(
        documents, split_sections(col("text")), ByteTokenizer(spark), "largest"
    )
    return counts.withColumn("n_tokens", col("n_tokens").cast("bigint"))


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_embedding(col("embedding"), EMBEDDING_SCALE).alias("vector")
    )
    index_dir = create_scratch_folder(spark, "vectors")
    build_vector_index(vectors, index_dir)
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return search_vector_index(queries, index_dir, NEIGHBOURS, exclude_own_id=True)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_packing_manifest` on the documents table."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Assign document pieces to 2,048-token sequences, replacing token ids with a checksum."""
    pieces = tokenize_and_split(
        documents, ByteTokenizer(documents.sparkSession), END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document.

    Returns per-document removal statistics and a digest of the retained content.
    """
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, then hash their turns and the content the mask covers."""
    return digest_conversations(
        parse_conversations(format_conversations(turns, compile_chat_template()))
    )


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of exact and near-duplicates."""
    return similarity_components(read_table(spark, data_dir, "documents"))
