"""Exact Jaccard similarity self-join on word shingles, using multi-ordering prefix filters.

Two sets that meet the similarity threshold share a prefix token under *every* global token ordering
(Rong et al., 2013). Candidate pairs are generated from the first ordering's prefixes, filtered by
the remaining orderings, and only then verified against the full sets. Cheap size, positional and
parity bitmap filters prune candidates along the way. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    least,
    struct,
)

from tailback.llm.rows import (
    distinct_doc_ids,
    map_rows,
    deduplicate_by_key,
    to_text_bytes,
)
from tailback.llm.shingles import ShingleOrderings, parity_bits, shingle_set
from tailback.operators.computed import with_computed
from tailback.operators.graph import connected_components
from tailback.operators.joins import skew_join
from tailback.session import eager_shuffle_cleanup
from tailback.storage.scratch import frees_scratch, materialize

WORDS_PER_SHINGLE = 5
SIMILARITY_THRESHOLD = 0.8
NUM_ORDERINGS = 3

_INITIAL_CENTRE_CANDIDATES = 3


@frees_scratch
def similarity_components(documents: DataFrame, **settings) -> DataFrame:
    """Run :meth:`JaccardJoin.components` and clean up intermediate tables and shuffle files."""
    with eager_shuffle_cleanup(documents.sparkSession):
        return JaccardJoin(documents, **settings).components()


def drop_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    components = similarity_components(documents, **settings)
    duplicate_ids = distinct_doc_ids(components.where("doc_id != component_id"))
    return deduplicate_by_key(documents).join(duplicate_ids, "doc_id", "left_anti")


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Sets are built from the full text by :func:`~tailback.llm.shingles.shingle_set`. A null or blank
    text has an empty set and matches nothing. Null and duplicate ids are handled by
    :func:`~tailback.llm.rows.deduplicate_by_key`. Only ``doc_id`` and ``text`` are read, and empty
    input produces empty output. Documents with identical sets are represented in the join by their
    smallest id: ``members`` maps each ``doc_id`` to its ``n_shingles`` and ``representative``.
    """

    def __init__(
        self,
        documents: DataFrame,
        words_per_shingle: int = WORDS_PER_SHINGLE,
        similarity: float = SIMILARITY_THRESHOLD,
        orders: int = NUM_ORDERINGS,
    ) -> None:
        if words_per_shingle < 1 or orders < 2 or not 0 < similarity <= 1:
            raise ValueError(
                "Need a word per shingle, two orders and a similarity in (0, 1]"
            )
        self._texts = to_text_bytes(documents)
        self._words = words_per_shingle
        self._order_count = orders
        self._similarity = Fraction(similarity).limit_denominator(1_000_000)
        self._orders = ShingleOrderings(
            self._texts, words_per_shingle, self._similarity
        )

        prefixes = materialize(self._first_prefixes())
        self._parities = prefixes.select("doc_id", "size", "parity")
        min_ids = prefixes.groupBy("digest").agg(F.min("doc_id").alias("first"))
        self.members = materialize(
            skew_join(prefixes, min_ids, ["digest"]).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "if(size > 0, first, doc_id) AS representative",
            )
        )
        representatives = self.members.where("doc_id = representative").select("doc_id")
        representative_prefixes = prefixes.join(representatives, "doc_id", "left_semi")
        self._postings = self._shared_postings(representative_prefixes)

    def links(self) -> DataFrame:
        """Return every matching pair of representatives ``a`` < ``b`` with its ``jaccard`` score.

        The pair count is quadratic in cluster size; :meth:`components` avoids enumerating them all.
        """
        singletons = self._postings.selectExpr(
            "*", "doc_id AS component", "false AS in_largest"
        )
        return self._verified(self._pairs_across(singletons))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id).

        The first pass compares documents with their bucket centres, which connects a cluster of
        near-duplicates at linear cost. The second compares all candidates that are still in
        different components, so no edge that could change the result is skipped.
        """
        seed_labels = connected_components(self._verified(self._pairs_with_centres()))
        labelled = _relabel_nodes(
            self._postings.selectExpr("*", "doc_id AS component"), seed_labels
        )
        cross_edges = self._verified(
            self._pairs_across(_filter_multi_component_buckets(labelled))
        )
        for endpoint in "ab":
            cross_edges = _relabel_nodes(cross_edges, seed_labels, endpoint)

        members = self.members.withColumnRenamed("representative", "component")
        for labels in (seed_labels, connected_components(cross_edges)):
            members = _relabel_nodes(members, labels)
        members = materialize(members)
        min_ids = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        return skew_join(members, min_ids, ["component"]).select(
            "doc_id", "n_shingles", "component_id"
        )

    def _first_prefixes(self) -> DataFrame:
        orderings = self._orders
        shingle_size = self._words

        def compute_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
            for doc_id, content in rows:
                shingles = shingle_set(content, shingle_size)
                digest = xxhash.xxh3_128_digest(shingles.tobytes())
                prefix = orderings.prefix(shingles, 0)
                yield doc_id, len(shingles), digest, parity_bits(shingles), prefix

        schema = "doc_id long, size long, digest binary, parity array<long>, prefix array<long>"
        return map_rows(self._texts, compute_signatures, schema)

    def _shared_postings(self, prefixes: DataFrame) -> DataFrame:
        """Build an inverted index of the prefix tokens that can produce a candidate pair.

        The postings for one ``token`` form a bucket. ``rest`` counts the set's tokens from this
        position onward, an upper bound on the overlap if this is the first shared token. For a
        matching pair, the first shared token is always flagged ``early`` in the smaller set.
        """
        postings = prefixes.selectExpr(
            "doc_id", "size", "posexplode(prefix) AS (place, token)"
        )
        is_early = self._enough("(size - place)", "size", "size")
        buckets = postings.groupBy("token").agg(
            expr(f"count(*) > 1 AND any({is_early}) AS useful")
        )
        shared = skew_join(
            postings, buckets.where("useful").select("token"), ["token"], "left_semi"
        )
        return materialize(
            shared.selectExpr("*", "size - place AS rest", f"{is_early} AS early")
        )

    def _pairs_with_centres(self) -> DataFrame:
        """Pair each document with its most frequent bucket centres.

        A bucket's centre is the document with the fewest rarer tokens, i.e. the least unique text.
        """
        centres = self._postings.groupBy("token").agg(
            expr("min(struct(place, doc_id, size, rest)) AS other")
        )
        rank_sql = "row_number() OVER (PARTITION BY a ORDER BY count DESC, b) AS rank"
        return (
            skew_join(self._postings, centres, ["token"])
            .where("doc_id != other.doc_id")
            .where(self._enough("least(rest, other.rest)", "size", "other.size"))
            .groupBy(col("doc_id").alias("a"), col("other.doc_id").alias("b"))
            .count()
            .selectExpr("a", "b", rank_sql)
            .where(col("rank") <= _INITIAL_CENTRE_CANDIDATES)
            .select("a", "b")
        )

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs, never joining two ``in_largest`` rows.

        Pairs that share a preceding token in ``before`` are skipped, as that token covers them.
        """
        doc_window = Window.partitionBy("doc_id").orderBy("place")
        previous_tokens = array(
            *[lag("token", offset).over(doc_window) for offset in (1, 2)]
        )
        postings = materialize(
            postings.withColumn("before", array_compact(previous_tokens))
        )
        early_postings = postings.where("early").selectExpr(
            "token",
            "in_largest AS side",
            "struct(doc_id, size, rest, component, before) AS other",
        )
        side_sql = "explode(if(in_largest, array(false), array(false, true))) AS side"
        return (
            postings.selectExpr("*", side_sql)
            .join(early_postings.hint("merge"), ["token", "side"])
            .where("component != other.component")
            .where("other.size < size OR other.size = size AND other.doc_id < doc_id")
            .where(self._enough("least(rest, other.rest)", "size", "other.size"))
            .where("NOT arrays_overlap(before, other.before)")
            .selectExpr(
                "least(doc_id, other.doc_id) AS a",
                "greatest(doc_id, other.doc_id) AS b",
            )
            .distinct()
        )

    @frees_scratch
    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return pairs ``a``, ``b`` that pass the remaining filters and the exact Jaccard check."""
        pairs = materialize(self._within_parity_bound(pairs))
        candidate_ids = distinct_doc_ids(
            pairs.selectExpr("explode(array(a, b)) AS doc_id")
        )
        profiles = materialize(
            self._profiles(self._texts.join(candidate_ids, "doc_id", "left_semi"))
        )
        prefix_cols = [name for name in profiles.columns if name.startswith("prefix")]
        prefix_filter = " AND ".join(
            f"arrays_overlap(of_a.{c}, of_b.{c})" for c in prefix_cols
        )
        filtered = (
            _join_pair_documents(pairs, profiles, prefix_cols)
            .where(prefix_filter)
            .select("a", "b")
        )
        sizes = {
            "shared": expr(
                "bigint(size(array_intersect(of_a.shingles, of_b.shingles)))"
            ),
            "size_a": expr("bigint(size(of_a.shingles))"),
            "size_b": expr("bigint(size(of_b.shingles))"),
        }
        return (
            with_computed(_join_pair_documents(filtered, profiles, ["shingles"]), sizes)
            .where(self._enough("shared", "size_a", "size_b"))
            .selectExpr("a", "b", "shared / (size_a + size_b - shared) AS jaccard")
        )

    def _within_parity_bound(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate pairs using the overlap upper bound from their parity bitmaps.

        False positives grow faster than the corpus, so they are pruned before any large shuffle.
        """
        bitmap_cols = {
            "both": concat("of_a.parity", "of_b.parity"),
            "width": least(F.size("of_a.parity"), F.size("of_b.parity")),
        }
        xor_sql = "aggregate(sequence(i, size(both) - 1, width), 0L, (bits, j) -> bits ^ both[j])"
        hamming_sql = (
            f"aggregate(sequence(0, width - 1), 0L, (n, i) -> n + bit_count({xor_sql}))"
        )
        max_overlap_sql = f"(of_a.size + of_b.size - {hamming_sql}) div 2"
        return (
            with_computed(
                _join_pair_documents(pairs, self._parities, ["size", "parity"]),
                bitmap_cols,
            )
            .where(self._enough(f"({max_overlap_sql})", "of_a.size", "of_b.size"))
            .select("a", "b")
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Compute each text's full shingle set and its prefixes under the remaining orderings.

        Full sets are larger than the source texts, so they are built only for candidates.
        """
        orderings = self._orders
        shingle_size = self._words
        ordering_ids = range(1, self._order_count)

        def compute_profiles(rows: Iterator[tuple]) -> Iterator[tuple]:
            for doc_id, content in rows:
                shingles = shingle_set(content, shingle_size)
                prefixes = [orderings.prefix(shingles, i) for i in ordering_ids]
                yield doc_id, shingles.view("int64"), *prefixes

        prefix_ddl = ", ".join(f"prefix{i} array<bigint>" for i in ordering_ids)
        return map_rows(
            texts,
            compute_profiles,
            f"doc_id bigint, shingles array<bigint>, {prefix_ddl}",
        )

    def _enough(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate that checks the similarity threshold using integer arithmetic."""
        numerator, denominator = self._similarity.as_integer_ratio()
        return f"{overlap} * {numerator + denominator} >= ({size} + {other_size}) * {numerator}"


def _join_pair_documents(
    pairs: DataFrame, documents: DataFrame, columns: list[str]
) -> DataFrame:
    """Join both documents' ``columns`` onto each pair as the structs ``of_a`` and ``of_b``."""
    for key in "ab":
        side = documents.select(
            col("doc_id").alias(key), struct(*columns).alias(f"of_{key}")
        )
        pairs = pairs.join(side.hint("merge"), key)
    return pairs


def _relabel_nodes(
    df: DataFrame, labels: DataFrame, column: str = "component"
) -> DataFrame:
    """Replace node ids in ``column`` with component labels, leaving unlabelled nodes unchanged."""
    joined = skew_join(df, labels.toDF(column, "label"), [column], "left")
    return joined.withColumn(column, coalesce("label", column)).drop("label")


def _filter_multi_component_buckets(postings: DataFrame) -> DataFrame:
    """Keep multi-component buckets and flag each one's largest component with ``in_largest``."""
    buckets = (
        postings.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            expr("max(struct(count, component)).component AS largest"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    flagged = skew_join(postings, buckets, ["token"]).selectExpr(
        "*", "component = largest AS in_largest"
    )
    return flagged.drop("largest", "n")
