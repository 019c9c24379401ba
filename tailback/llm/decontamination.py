"""Detect benchmark contamination in documents, even when numbers, names or units are substituted.

Texts are normalized into templates with typed placeholders for those words, and their n-grams
(token windows) are joined by hash. A passage must also fill the item's slots consistently: a name
that replaces Alice must do so throughout. Items with the same template and the same pattern of
repeated values form a family, which is matched once for all its members. Only built-in Spark
functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    lag,
    last,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tailback.llm.rows import distinct_doc_ids, with_join_hint, deduplicate_by_key
from tailback.operators.computed import with_computed
from tailback.storage.scratch import materialize

# Spelled-out numbers, treated the same as digits.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm km meter meters metre metres centimeter centimeters kilometer kilometers inch inches
    foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons pint pints cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    cent cents dollar dollars euro euros yen
    percent degree degrees
""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\d++(?:[.,]\d++)*+"


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for classifying a passage as a copy of a benchmark item.

    ``window`` is the n-gram size. Matching n-grams must cover at least ``tokens`` tokens, or all of
    a shorter item. ``consistency`` is the minimum slot consistency, where 1 means that the item's
    values map one-to-one to the passage's.

    Placeholders alone would match any list of numbers or names, so a passage with substituted
    values must also contain at least ``window / 2`` literal words in total, or all of the item's
    if it has fewer. A single literal word is never enough, as it may just introduce a list.
    """

    window: int = 8
    tokens: int = 13
    consistency: float = 0.75


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return ``contaminated``, ``matched_tokens`` and ``item_ids`` for each ``doc_id``.

    A token is counted once even if it matches several items. An empty benchmark flags no
    documents. See :func:`find_passages` for other edge cases.
    """
    items = _prepare_benchmark_items(benchmark)
    leaks = (
        _score_passages(documents, items, thresholds)
        .where("leaked")
        .groupBy("doc_id")
        .agg(
            expr(
                "bigint(size(array_distinct(flatten(collect_set(places))))) AS matched_tokens"
            ),
            collect_set("family").alias("families"),
        )
        .selectExpr("doc_id", "matched_tokens", "explode(families) AS family")
        .join(items.select("family", "item_id"), "family")
        .groupBy("doc_id", "matched_tokens")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    doc_ids = documents.select("doc_id").where("doc_id IS NOT NULL").distinct()
    return doc_ids.join(leaks, "doc_id", "left").selectExpr(
        "doc_id",
        "matched_tokens IS NOT NULL AS contaminated",
        "coalesce(matched_tokens, 0) AS matched_tokens",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return uncontaminated documents unchanged, one row per ``doc_id``. Null ids are dropped."""
    leaks = distinct_doc_ids(
        _score_passages(
            documents, _prepare_benchmark_items(benchmark), thresholds
        ).where("leaked")
    )
    return deduplicate_by_key(documents).join(leaks, "doc_id", "left_anti")


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one row per document passage and benchmark family whose template it matches.

    Columns: ``doc_id``, the half-open token span ``start`` to ``end``, the family's ``item_ids``,
    ``matched_tokens``, ``changed_slots`` relative to the closest of those items, ``consistency``
    and the ``leaked`` flag. Copies are detected despite changes in case, punctuation or whitespace.
    Each family that shares an n-gram is scored independently, so passages may overlap.

    Null texts, and texts or items shorter than one n-gram, never match; long ones are not
    truncated. Null and duplicate ids are handled by :func:`~tailback.llm.rows.deduplicate_by_key`.
    Only the id and text columns are read, and the result is empty if either input is empty.
    """
    items = _prepare_benchmark_items(benchmark)
    changed = "filter(bindings, binding -> binding.word != words[binding.slot])"
    span_cols = ["doc_id", "start", "end"]
    result_cols = ["consistency", "leaked"]
    return (
        _score_passages(documents, items, thresholds)
        .join(items.select("family", "item_id", "words"), "family")
        .groupBy("family", *span_cols, "matched_tokens", *result_cols)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            expr(f"min(size(array_distinct({changed}.slot))) AS changed_slots"),
        )
        .select(*span_cols, "item_ids", "matched_tokens", "changed_slots", *result_cols)
    )


def _score_passages(
    docs: DataFrame, items: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Score passages per ``doc_id`` and ``family``, including their ``places`` and ``bindings``.

    N-grams that are verbatim or at least half literal are high-confidence (``firm``). The rest can
    be misaligned, as in a list with an inserted value, so they never override a leak established
    by the high-confidence n-grams.
    """
    tokens = (
        _group_hits_into_passages(
            _match_windows(docs, items, thresholds.window), thresholds.window
        )
        .withColumn(
            "firm",
            expr(f"reading = 0 OR 2 * size(literal_steps) >= {thresholds.window}"),
        )
        .selectExpr("*", "posexplode(arrays_zip(words, slots)) AS (step, token)")
    )
    binding = (
        "nvl2(token.slots, struct(token.slots AS slot, token.words AS word), NULL)"
    )
    literal_position = "if(array_contains(literal_steps, step), start + step, NULL)"
    passages = tokens.groupBy("doc_id", "family", "passage").agg(
        F.min("start").alias("start"),
        (F.max("start") + thresholds.window).alias("end"),
        expr("collect_set(start + step) AS places"),
        expr(f"collect_set({binding}) AS bindings"),
        expr("collect_set(if(firm, start + step, NULL)) AS firm_places"),
        expr(f"collect_set(if(firm, {binding}, NULL)) AS firm_bindings"),
        expr(f"size(collect_set({literal_position})) AS literals"),
        F.min("item_literals").alias("item_literals"),
        least(F.min("item_tokens"), lit(thresholds.tokens)).alias("needed"),
    )

    def is_match(positions_col: str, bindings_col: str) -> Column:
        is_consistent = _binding_consistency(bindings_col) >= thresholds.consistency
        return (size(positions_col) >= col("needed")) & is_consistent

    enough_literals = expr(
        f"literals >= least({thresholds.window} / 2, greatest(item_literals, 2))"
    )
    leaked = (enough_literals & is_match("places", "bindings")) | is_match(
        "firm_places", "firm_bindings"
    )
    metrics = {
        "matched_tokens": size("places"),
        "consistency": _binding_consistency("bindings"),
    }
    return passages.withColumns(metrics).withColumn("leaked", leaked)


def _match_windows(
    documents: DataFrame, items: DataFrame, ngram_size: int
) -> DataFrame:
    """Join each document n-gram to every benchmark family that contains it.

    Placeholder-only n-grams match very many families and cannot establish a leak alone, so they
    are joined only to families that the same document matches on another n-gram.
    """
    entries = _build_benchmark_windows(items, ngram_size)
    keys = with_join_hint(materialize(entries.select("key").distinct()), lit(32))
    hinted_entries = with_join_hint(entries, lit(8 * (ngram_size + 10)))
    ngrams = _build_document_windows(
        deduplicate_by_key(documents.select("doc_id", "text")), ngram_size
    )
    literal_steps = expr(
        f"filter(sequence(0, {ngram_size - 1}), step -> literal[step])"
    )
    hits = materialize(
        ngrams.join(keys, "key", "semi")
        .withColumn("literal_steps", literal_steps)
        .drop("literal")
    )
    all_masked = expr("reading > 0 AND size(literal_steps) = 0")
    anchored = hits.where(~all_masked).join(hinted_entries, "key")
    masked_entries = with_join_hint(entries.where("bare"), lit(8 * (ngram_size + 10)))
    candidates = (
        anchored.select("doc_id", "family").distinct().join(masked_entries, "family")
    )
    return anchored.unionByName(
        hits.where(all_masked).hint("merge").join(candidates, ["doc_id", "key"])
    )


def _binding_consistency(bindings: str) -> Column:
    """Score distinct (slot, word) pairs: 1 if they are one-to-one, lower with more conflicts."""
    slots, words = (
        size(array_distinct(f"{bindings}.{field}")) for field in ("slot", "word")
    )
    return coalesce(try_divide(least(slots, words), size(bindings)), lit(1.0))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Add each item's ``family`` and ``slots``, numbering slots by their value's first position."""
    items = _canonicalize_texts(
        deduplicate_by_key(benchmark.select("item_id", "text"), "item_id")
    )
    slot_values = expr("zip_with(words, kinds, (word, kind) -> nvl2(kind, word, NULL))")
    columns = {
        "form": expr(_mask_slots_sql("kind IS NOT NULL")),
        "slots": expr(
            "transform(fillers, filler -> int(array_position(fillers, filler)) - 1)"
        ),
        "item_literals": expr("size(filter(kinds, kind -> kind IS NULL))"),
    }
    items = with_computed(with_computed(items, {"fillers": slot_values}), columns).drop(
        "fillers"
    )
    return materialize(items.withColumn("family", xxhash64("form", "slots")))


def _canonicalize_texts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the hashes of its lowercased ``words`` and their slot ``kinds``."""
    tokens = with_computed(
        texts, {"tokens": regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)}
    )
    lowered = tokens.withColumn(
        "lowered", transform("tokens", lambda token: lower(token))
    )
    columns = {
        "words": transform("lowered", lambda word: xxhash64(word)),
        "kinds": zip_with("tokens", "lowered", _slot_kind),
    }
    return with_computed(lowered, columns).drop("text", "tokens", "lowered")


def _slot_kind(token: Column, lowered: Column) -> Column:
    """Classify a token as a number, unit or name, or return null for a literal word.

    Names are detected by mixed case, regardless of their position in the sentence.
    """
    return (
        when((token < "A") | lowered.isin(NUMBER_WORDS), "<number>")
        .when(lowered.isin(UNITS), "<unit>")
        .when((token != lowered) & (token != upper(token)), "<name>")
    )


def _mask_slots_sql(is_slot: str) -> str:
    return (
        f"zip_with(words, kinds, (word, kind) -> if({is_slot}, xxhash64(kind), word))"
    )


def _windows(canonical: DataFrame, variants: list[str], ngram_size: int) -> DataFrame:
    """Emit an n-gram hash ``key`` per ``start`` and variant; ``reading`` 0 is the unmasked text."""
    starts = f"if(size(words) >= {ngram_size}, sequence(0, size(words) - {ngram_size}), NULL)"
    hash_args = ", ".join(f"template[start + {offset}]" for offset in range(ngram_size))
    return (
        canonical.selectExpr(
            "*",
            f"posexplode(array(words, {', '.join(variants)})) AS (reading, template)",
        )
        .selectExpr("*", f"explode({starts}) AS start")
        .withColumn("key", expr(f"xxhash64({hash_args})"))
    )


def _build_document_windows(documents: DataFrame, ngram_size: int) -> DataFrame:
    is_literal = transform("kinds", lambda kind: kind.isNull())
    canonical = with_computed(_canonicalize_texts(documents), {"literal": is_literal})
    slices = [
        f"slice({name}, start + 1, {ngram_size}) AS {name}"
        for name in ("words", "literal")
    ]
    return _windows(
        canonical, [_mask_slots_sql("kind IS NOT NULL")], ngram_size
    ).selectExpr("key", "doc_id", "start", "reading", *slices)


def _build_benchmark_windows(items: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per ``key`` and ``family``, with its ``slots`` and first and last start.

    Names cannot be detected in an all-lowercase or all-uppercase copy, so items are also indexed
    with their names unmasked. ``bare`` marks n-grams that consist only of placeholders.
    """
    all_masked = f"reading = 1 AND forall(slice(kinds, start + 1, {ngram_size}), kind -> kind IS NOT NULL)"
    over_ngram = f"OVER (PARTITION BY family, slice(form, start + 1, {ngram_size}))"
    slots = f"slice(slots, start + 1, {ngram_size})"
    # An n-gram that repeats within an item with different values is ambiguous, so binds no slots.
    unambiguous_slots = (
        "if(min(least_slots) = max(most_slots), min(least_slots), array())"
    )
    entries = (
        _windows(items, ["form", _mask_slots_sql("kind != '<name>'")], ngram_size)
        .selectExpr(
            "key",
            "family",
            "size(words) AS item_tokens",
            "item_literals",
            f"{all_masked} AS bare",
            f"min(start) {over_ngram} AS first_start",
            f"max(start) {over_ngram} AS last_start",
            f"min({slots}) {over_ngram} AS least_slots",
            f"max({slots}) {over_ngram} AS most_slots",
        )
        .groupBy("key", "family", "item_tokens", "item_literals")
        .agg(
            bool_or("bare").alias("bare"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            expr(unambiguous_slots).alias("slots"),
        )
    )
    return materialize(entries)


def _group_hits_into_passages(hits: DataFrame, ngram_size: int) -> DataFrame:
    """Keep the most literal hit per position and family, and assign it a ``passage`` number.

    A passage extends across adjacent n-grams and short edits while the item position advances.
    N-grams that repeat in the item can bridge two copies, so the unique ones (anchors) must also be
    in order. When the anchors restart, the bridging n-grams count towards both passages' lengths.
    """
    by_start = Window.partitionBy("doc_id", "family").orderBy("start", "reading")
    hits = hits.withColumn(
        "again", lag("start").over(by_start).eqNullSafe(col("start"))
    )
    prev_hit = lag(struct("start", "first_start")).over(by_start)
    extends_run = f"start <= previous.start + {2 * ngram_size} AND last_start > previous.first_start"
    anchor = expr("if(first_start = last_start, struct(run, first_start), NULL)")
    prev_anchor = last(anchor, True).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    by_start_desc = Window.partitionBy("doc_id", "family").orderBy(desc("start"))
    next_anchor = last(when(anchor.isNotNull(), struct("run", "own")), True).over(
        by_start_desc
    )
    return (
        hits.where("NOT again")
        .withColumn("previous", prev_hit)
        .withColumn(
            "run", count_if(expr(f"({extends_run}) IS NOT TRUE")).over(by_start)
        )
        .withColumn("restarts", anchor <= prev_anchor)
        .withColumn("own", col("run") + count_if("restarts").over(by_start))
        .withColumn("ahead", next_anchor)
        .selectExpr(
            "*",
            "explode(sequence(own, if(ahead.run = run, ahead.own, own))) AS passage",
        )
        .withColumn("slots", expr("if(passage = own, slots, array())"))
    )
