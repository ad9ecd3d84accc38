"""Information-theoretic PII sanitisation (based on Sánchez and Batet, 2016), using only Spark SQL functions.

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in the corpus. Redacting
them is not enough if another term, such as the owner's name, reveals one. Each term that co-occurs with an entity is
therefore scored by their pointwise mutual information (PMI), normalised by the entity's information content,

    disclosure = log(P(entity, term) / (P(entity) P(term))) / -log P(entity),

where each probability is a fraction of all documents. The score is 0 for an unrelated term and 1 for a term that only
occurs with the entity. A term above the threshold is generalised to its initial if that is common enough to be safe,
and is removed otherwise. Entities are generalised to their kind.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    bit_xor,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    exists,
    explode,
    first,
    forall,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from shelfcast.execution import eager_shuffle_cleanup, materialize, release, union_all
from shelfcast.llm.expressions import let, text_or_empty
from shelfcast.operators.skew import look_up

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, replacement: string>>"
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"
SIEVE_BITS = 22
MAX_DIRECT_SEARCH_SPELLINGS = 64


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_card(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_values = transform(split(reverse(_extract_digits(value)), ""), luhn_value)
    passes_luhn = aggregate(luhn_values, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_extract_digits(value)).between(12, 19), passes_luhn).otherwise(
        False
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class EntityKind:
    """Detection rules for one kind of PII. A match of ``pattern`` is an entity if it passes ``is_valid``.

    ``hint`` is a cheap prefilter regex: a text that does not match it contains no entity of this kind.
    """

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]

    def occurs(self, text: Column) -> Column:
        has_valid_match = exists(
            regexp_extract_all(text, lit(self.pattern), 0), self.is_valid
        )
        return when(text.rlike(self.hint), has_valid_match).otherwise(False)


# Possessive quantifiers and lookbehinds do not affect the matches. They keep matching time linear and avoid stack
# overflows on long runs.
ENTITY_KINDS = {
    "email": EntityKind(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
        lower,
    ),
    "ip": EntityKind(
        r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, lambda value: value
    ),
    "card": EntityKind("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    "phone": EntityKind(
        r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits
    ),
}


@dataclass(frozen=True)
class DisclosureThresholds:
    """Thresholds that determine whether a term reveals an entity.

    The term must co-occur with the entity, at any distance, in at least ``min_texts`` distinct texts; otherwise every
    rare word in a single text would look revealing. Its disclosure must also exceed ``threshold``. Revealing terms
    are redacted in all texts, or only in texts that contain PII if ``everywhere`` is false.
    """

    threshold: float = 0.9
    min_texts: int = 2
    everywhere: bool = True


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"{TERM_CHARACTER}+"), 0)


def _explode_distinct_terms() -> Column:
    return explode(array_distinct(_extract_terms(lower(text_or_empty())))).alias("term")


def _text_key() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    docs_by_text = docs.groupBy(_text_key().alias("text_key"))
    return docs_by_text.agg(
        count("*").alias("copies"), first(text_or_empty()).alias("text")
    )


def _prefilter_by_hash(
    df: DataFrame, value: Column, lookup: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Keep rows whose ``value`` may match a ``key`` in ``lookup``, or with "anti", rows that definitely do not.

    Only the keys' hash buckets are broadcast, and their number is bounded. Rows that cannot match then avoid the
    join shuffle.
    """

    def hash_bucket(column: Column | str) -> Column:
        return xxhash64(column).bitwiseAND(2**SIEVE_BITS - 1)

    key_buckets = lookup.select(hash_bucket(key).alias("bucket")).distinct()
    return df.join(
        broadcast(key_buckets), hash_bucket(value) == key_buckets["bucket"], how
    )


def _matches(texts: DataFrame, pattern: Column) -> DataFrame:
    """Return one row per match with its ``number``, ``value`` and the text since the previous match (``before``)."""
    gaps_and_values = arrays_zip(
        split("text", pattern), regexp_extract_all("text", pattern, 0)
    )
    match_structs = gaps_and_values.cast("array<struct<before: string, value: string>>")
    exploded = texts.select("*", posexplode(match_structs).alias("number", "match"))
    matches = exploded.select("*", "match.*").filter("value IS NOT NULL")
    return matches.withColumn(
        "advance", length("before").cast("long") + length("value")
    )


def _add_match_offsets(matches: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each match's ``start`` and ``end`` offsets in code points."""
    end = F.sum("advance").over(
        Window.partitionBy("text_key", *partition_cols).orderBy("number")
    )
    return matches.withColumn("end", end).withColumn(
        "start", col("end") - length("value")
    )


def _find_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return every valid match with its span and canonical ``entity``."""

    def match_kind(name: str, kind: EntityKind) -> DataFrame:
        entity = when(
            kind.is_valid(col("value")),
            concat(lit(f"{name}:"), kind.canonical(col("value"))),
        )
        return _matches(
            texts.filter(kind.occurs(col("text"))), lit(kind.pattern)
        ).select(
            "text_key",
            "copies",
            lit(name).alias("kind"),
            "number",
            "value",
            "advance",
            entity.alias("entity"),
        )

    matches = _add_match_offsets(
        union_all(match_kind(name, kind) for name, kind in ENTITY_KINDS.items()), "kind"
    )
    return matches.filter("entity IS NOT NULL").select(
        "text_key", "copies", "kind", "start", "end", "entity"
    )


def _find_recurring_entities(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Return entity-text pairs for entities in at least ``min_texts`` texts, with the document count ``n_entity``.

    Entities that occur in exactly the same texts, as in a copied address list, have identical scores, so only one
    representative is kept. Sets of texts are compared by a 128-bit fingerprint.
    """
    pairs = mentions.select("entity", "text_key", "copies").distinct()
    fingerprint = array(
        *(bit_xor(xxhash64(lit(seed), "text_key")) for seed in range(2))
    ).alias("fingerprint")
    entities = pairs.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), count("*").alias("n"), fingerprint
    )
    by_fingerprint = entities.filter(col("n") >= min_texts).groupBy(
        "fingerprint", "n_entity"
    )
    representatives = by_fingerprint.agg(F.min("entity").alias("entity"))
    return look_up(pairs, representatives, ["entity"], "inner").select(
        "text_key", "entity", "n_entity"
    )


def _count_cooccurrences(
    texts: DataFrame,
    entity_texts: DataFrame,
    term_counts: DataFrame,
    n_docs: int,
    limits: DisclosureThresholds,
) -> DataFrame:
    """Count the documents with both an entity and a term (``n_both``) for every pair that can exceed the threshold.

    Exceeding it requires n_term < n_both * (n_docs / n_entity) ** (1 - threshold), and n_both is at most n_entity,
    so more frequent terms are pruned before pairing. The bound is raised by one to guard against rounding errors.
    """
    bound = col("n_entity") * F.pow(n_docs / col("n_entity"), 1 - limits.threshold) + 1
    with_bounds = texts.join(
        entity_texts.groupBy("text_key").agg(F.max(bound).alias("bound")), "text_key"
    )
    terms = with_bounds.select("text_key", "copies", "bound", _explode_distinct_terms())
    with_counts = look_up(
        terms, term_counts.filter(col("n_term") >= limits.min_texts), ["term"], "inner"
    )
    pairs = (
        with_counts.filter("n_term < bound")
        .join(entity_texts, "text_key")
        .filter(col("n_term") < bound)
    )
    grouped_pairs = pairs.groupBy("entity", "n_entity", "term", "n_term")
    counts = grouped_pairs.agg(
        F.sum("copies").alias("n_both"), count("*").alias("n_texts")
    )
    return counts.filter(col("n_texts") >= limits.min_texts)


def _find_revealing_terms(
    cooccurrences: DataFrame,
    term_counts: DataFrame,
    n_docs: int,
    limits: DisclosureThresholds,
) -> DataFrame:
    """Return the terms above the threshold, and whether each term's initial is safe for every entity it reveals.

    An initial discloses at most its own information content, and is at least as frequent as its most frequent term.
    """
    initial = substring("term", 1, 1).alias("initial")
    initial_counts = term_counts.groupBy(initial).agg(
        F.max("n_term").alias("n_initial")
    )
    pairs = look_up(
        cooccurrences.select("*", initial), initial_counts, ["initial"], "inner"
    )

    def information_content(count_col: str) -> Column:
        return log(n_docs / col(count_col))

    def exceeds_threshold(disclosed_info: Column) -> Column:
        return (
            try_divide(disclosed_info, information_content("n_entity"))
            > limits.threshold
        )

    pmi = (
        information_content("n_entity")
        + information_content("n_term")
        - information_content("n_both")
    )
    is_initial_safe = bool_and(~exceeds_threshold(information_content("n_initial")))
    return (
        pairs.filter(exceeds_threshold(pmi))
        .groupBy("term")
        .agg(is_initial_safe.alias("keeps_initial"))
    )


def _find_revealing_spellings(docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Collect the original ``spellings`` of the revealing terms in each text that contains any."""
    texts = docs.select(_text_key().alias("text_key"), text_or_empty().alias("text"))
    spellings = texts.select(
        "text_key",
        explode(array_distinct(_extract_terms(col("text")))).alias("spelling"),
    )
    candidates = _prefilter_by_hash(
        spellings.withColumn("term", lower("spelling")),
        col("term"),
        revealing_terms,
        "term",
    )
    matches = look_up(candidates, revealing_terms, ["term"], "inner")
    return matches.groupBy("text_key").agg(collect_set("spelling").alias("spellings"))


def _find_term_spans(
    docs: DataFrame, spellings: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    """Return the spans of the revealing terms, searching only the texts listed in ``spellings``.

    Texts with few spellings are searched with a regex alternation. That would take quadratic time for many
    spellings, so in that case every term is extracted and looked up instead.
    """
    alternatives = concat_ws("|", "spellings")
    whole_term = concat(
        lit(f"(?<!{TERM_CHARACTER})(?:"), alternatives, lit(f")(?!{TERM_CHARACTER})")
    )
    pattern = when(
        size("spellings") <= MAX_DIRECT_SEARCH_SPELLINGS, whole_term
    ).otherwise(f"{TERM_CHARACTER}+")
    texts = _deduplicate_texts(
        _prefilter_by_hash(docs, _text_key(), spellings, "text_key")
    )
    with_patterns = texts.join(
        spellings.select("text_key", pattern.alias("pattern")), "text_key"
    )
    terms = _add_match_offsets(_matches(with_patterns, col("pattern"))).withColumn(
        "term", lower("value")
    )
    replacement = when(
        col("keeps_initial"), concat(substring("value", 1, 1), lit("."))
    ).otherwise(REDACTION_PLACEHOLDER)
    return look_up(terms, revealing_terms, ["term"], "inner").select(
        "text_key",
        lit(TERM_KIND).alias("kind"),
        "start",
        "end",
        replacement.alias("replacement"),
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each text's spans into a sorted array. ``covered`` is the maximum end offset of the preceding spans."""
    ranked = spans.withColumn(
        "rank", array_position(lit([*ENTITY_KINDS, TERM_KIND]), col("kind"))
    )
    preceding = (
        Window.partitionBy("text_key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = ranked.withColumn(
        "covered", coalesce(F.max("end").over(preceding), lit(0))
    )
    span = struct("start", "rank", "end", "kind", "replacement", "covered")
    return with_coverage.groupBy("text_key").agg(
        sort_array(collect_list(span)).alias("spans")
    )


def _redact_spans(spans: Column) -> Column:
    """Return the text with its spans replaced. Fixed-width UTF-32 allows slicing without scanning from the start."""

    def redact(utf32_text: Column) -> Column:
        def decode_slice(start: Column, n_bytes: Column) -> Column:
            slice_bytes = substr(
                utf32_text, (4 * start + 1).cast("int"), n_bytes.cast("int")
            )
            return decode(concat(lit(UTF32_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def render_segment(span: Column) -> Column:
            gap = span["start"] - span["covered"]
            return when(
                gap >= 0,
                concat(decode_slice(span["covered"], 4 * gap), span["replacement"]),
            )

        suffix = decode_slice(array_max(spans["end"]), length(utf32_text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    return let(encode(make_valid_utf8(text_or_empty()), "UTF-32"), redact)


def sanitise(
    docs: DataFrame, limits: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Add the ``spans`` of PII and revealing terms found in the full ``text``, and the ``sanitised_text``.

    Span offsets are in code points, end exclusive. Spans are sorted by start, then by kind in ``ENTITY_KINDS`` order
    with terms last. Matches of one kind are leftmost and non-overlapping, and invalid matches are dropped without
    rescanning. Spans of different kinds may overlap, in which case the first span's replacement covers all of them.

    Texts without spans, including null and empty texts, are returned unchanged. All rows and other columns are
    preserved, but existing columns with an output column's name are overwritten. Duplicate rows count as separate
    documents but as one distinct text. Only texts that have spans, or share a hash bucket with one that does, are
    shuffled.
    """
    has_entity = reduce(
        operator.or_, (kind.occurs(text_or_empty()) for kind in ENTITY_KINDS.values())
    )
    pii_docs = docs.filter(
        when(text_or_empty().rlike("[0-9@]"), has_entity).otherwise(False)
    )

    with eager_shuffle_cleanup(docs.sparkSession):
        texts = materialize(_deduplicate_texts(pii_docs))
        mentions = materialize(_find_entity_mentions(texts))
        entity_texts = materialize(_find_recurring_entities(mentions, limits.min_texts))
        term_counts = materialize(
            docs.select(_explode_distinct_terms())
            .groupBy("term")
            .agg(count("*").alias("n_term"))
        )
        n_docs = docs.count()
        cooccurrences = _count_cooccurrences(
            texts, entity_texts, term_counts, n_docs, limits
        )
        revealing_terms = materialize(
            _find_revealing_terms(cooccurrences, term_counts, n_docs, limits)
        )
        search_docs = docs if limits.everywhere else texts
        spellings = materialize(_find_revealing_spellings(search_docs, revealing_terms))

        tag = concat(lit("["), upper("kind"), lit("]"))
        entity_spans = mentions.select(
            "text_key", "kind", "start", "end", tag.alias("replacement")
        )
        text_spans = materialize(
            _collect_spans(
                entity_spans.unionByName(
                    _find_term_spans(search_docs, spellings, revealing_terms)
                )
            )
        )
        release(texts, mentions, entity_texts, term_counts, revealing_terms, spellings)

    # Nest the lookup columns in a struct named after an output column to avoid collisions with the caller's columns.
    span_lookup = text_spans.select(struct("text_key", "spans").alias("spans"))
    rows = docs.drop("spans", "sanitised_text")
    candidates, clean = (
        _prefilter_by_hash(rows, _text_key(), text_spans, "text_key", how)
        for how in ("semi", "anti")
    )
    joined = candidates.join(span_lookup, _text_key() == col("spans.text_key"), "left")
    spans = col("spans.spans")
    empty_spans = array().cast(SPANS_TYPE)
    original = col("text").cast("string")
    output_spans = transform(
        spans,
        lambda span: struct(
            span["kind"], span["start"], span["end"], span["replacement"]
        ),
    )
    redacted = joined.withColumn(
        "sanitised_text", when(spans.isNull(), original).otherwise(_redact_spans(spans))
    )
    return clean.withColumns({"spans": empty_spans, "sanitised_text": original}).union(
        redacted.withColumn(
            "spans", coalesce(output_spans.cast(SPANS_TYPE), empty_spans)
        )
    )
