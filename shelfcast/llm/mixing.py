"""Block-level mixing of sources to target weights, using only Spark SQL functions.

1. Concatenate the words of each source's documents and split them into fixed-length blocks.
2. Split the output, a sequence of slots with one block each, into shards. Each shard's per-source counts are a
   multinomial draw, conditioned on every source's total so that the target word counts are met exactly.
3. Number each source's slots across the shards. That number gives an epoch and an index, which a pseudorandom
   permutation keyed by source and epoch maps to a block. Within an epoch, blocks are sampled without replacement.
4. Join blocks to their slots by index.

The plan depends only on word counts and hashes, so it is deterministic regardless of partitioning, a skewed source
is spread across all tasks, and texts are shuffled only once, in the final step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.execution import materialize, release
from shelfcast.llm.expressions import let, text_or_empty
from shelfcast.operators.ranking import add_running_totals

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_WITH_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
SHUFFLE_ROUNDS = 48
TICKETS_PER_ROW = 10_000

# The per-source table is sorted in a single task and broadcast, so its size must be bounded.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``total_share`` times the corpus word count, with at most ``max_epochs`` per source."""

    total_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 0


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """

    def swap_or_not(current: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - current, size)
        return when(
            xxhash64(key, round_num, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _source_key() -> Column:
    """Return a non-null key for ``source`` that sorts by code point, with the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _document_key() -> Column:
    """Return a key that identifies a document even when ids are null or duplicated."""
    fingerprint = xxhash64(col("doc_id").cast("long"), _source_key(), text_or_empty())
    return struct(
        col("doc_id").cast("long").alias("doc_id"), fingerprint.alias("fingerprint")
    )


def _materialize_source_table(sources: DataFrame) -> DataFrame:
    materialized = materialize(sources)
    if materialized.count() > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources cannot each be given a weight; group them first"
        )
    return materialized


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    sources = _materialize_source_table(
        docs.select(col("source").cast("string")).distinct()
    )
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return sources.select(
        "source", lit(list(cycle))[rank % len(cycle)].cast("double").alias("weight")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size and its water-filling ``target``: a common level times its weight, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Treating any prefix of that order as capped gives a
    lower bound on the level. One prefix gives the exact value, so the true level is the maximum of these bounds.
    """
    cap = col("source_size") * settings.max_epochs
    weight = col("weight")
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    weight_sums = valid_weights.groupBy(_source_key().alias("stream")).agg(
        F.sum(weight).cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    sources = _materialize_source_table(
        source_sizes.join(weight_sums, "stream", "left").fillna({"weight": 0.0})
    )

    fill_order = struct(try_divide(cap, weight), "stream")
    preceding_caps = when(
        weight > 0, F.sum(when(weight > 0, cap)).over(Window.orderBy(fill_order)) - cap
    )
    remaining_words = (
        settings.total_share * F.sum("source_size").over(Window.partitionBy())
        - preceding_caps
    )
    remaining_weight = F.sum(weight).over(Window.orderBy(fill_order.desc()))
    levels = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return levels.select(
        "stream",
        "source_size",
        least(cap.cast("double"), level * weight).alias("target"),
    )


def _compute_shard_counts(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the number of slots ``n`` that each source fills in each shard.

    Each block in a source's quota gets a global index, ``ticket``. Randomly permuting these indices onto the slots
    is equivalent to a multinomial draw conditioned on the per-source totals.
    """
    length = settings.block_words
    quotas = targets.selectExpr(
        "stream", "source_size", "bigint(round(target)) AS quota"
    ).filter("quota > 0")
    block_quotas = quotas.withColumn(
        "n_blocks", expr(f"(source_size + {length - 1}) div {length}")
    ).withColumn(
        "n_tickets",
        expr(
            f"quota div source_size * n_blocks + (quota % source_size + {length - 1}) div {length}"
        ),
    )
    ranges = block_quotas.withColumns(
        {
            "tickets_upto": F.sum("n_tickets").over(Window.orderBy("stream")),
            "tickets_total": F.sum("n_tickets").over(Window.partitionBy()),
        }
    )
    chunk_starts = expr(
        f"explode(sequence(tickets_upto - n_tickets, tickets_upto - 1, {TICKETS_PER_ROW}))"
    )
    n_partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tickets = (
        ranges.withColumn("first", chunk_starts)
        .repartition(n_partitions, "first")
        .withColumn(
            "ticket",
            expr(
                f"explode(sequence(first, least(first + {TICKETS_PER_ROW}, tickets_upto) - 1))"
            ),
        )
    )
    slots = tickets.withColumn(
        "slot", permute_index(col("ticket"), col("tickets_total"), lit(settings.seed))
    )
    shard = expr(f"slot div {settings.shard_blocks}").alias("shard")
    return slots.groupBy("stream", "source_size", "quota", "n_blocks", shard).agg(
        count("*").alias("n")
    )


def _assign_slots(shard_counts: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each slot of each shard an ``epoch``, a source ``block`` and the ``length`` to read from that block.

    A source's final partial block stays last in every epoch, and its last slot is truncated to meet the quota.
    """
    length = settings.block_words
    seed = lit(settings.seed)
    cumulative = add_running_totals(
        shard_counts, ["shard"], {"draws": col("n")}, by=["stream"]
    )
    draws = cumulative.withColumn(
        "draw", expr("explode(sequence(draws_upto - n, draws_upto - 1))")
    ).selectExpr(
        "*",
        "draw div n_blocks AS epoch",
        "draw % n_blocks AS index",
        f"source_size div {length} AS n_full",
    )
    keyed_draws = draws.withColumn("key", xxhash64(seed, "stream", "epoch"))
    permuted_index = permute_index(col("index"), col("n_full"), col("key"))
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(seed, "stream", "draw"), "stream", "draw"
    )
    return keyed_draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        "epoch",
        when(expr("index < n_full"), permuted_index)
        .otherwise(col("index"))
        .alias("block"),
        expr(
            f"least({length}, least(source_size, quota - epoch * source_size) - index * {length})"
        ).alias("length"),
    )


@dataclass(frozen=True)
class Mixture:
    """A planned mix of ``docs``.

    ``packed`` holds each input row's ``size`` and ``start`` offset in its source's word stream. ``pieces`` has one
    row per document per slot, with the selected word range given by ``first_word`` and ``n_words``.
    """

    docs: DataFrame
    targets: DataFrame
    packed: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, and words ``taken``, including repeats."""
        join_keys = ["stream", "start", "size"]
        word_counts = self.pieces.groupBy(join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.packed.join(broadcast(self.targets), "stream").join(
            word_counts, join_keys, "left"
        )
        return joined.selectExpr(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: one row per ``shard`` and ``slot``, with its ``source`` and ``words``."""
        doc_pieces = self.pieces.groupBy("identity").agg(
            collect_list(
                struct("shard", "slot", "start", "first_word", "n_words")
            ).alias("pieces")
        )
        texts = self.docs.select(
            _document_key().alias("identity"), "source", "text"
        ).dropDuplicates(["identity"])

        def slice_pieces(words: Column) -> Column:
            return transform(
                "pieces",
                lambda piece: piece.withField("words", _slice_words(piece, words)),
            )

        parts = texts.join(doc_pieces, "identity").select(
            "source", inline(let(_extract_words(WORD_PATTERN), slice_pieces))
        )
        sorted_parts = sort_array(collect_list(struct("start", "words")))
        return parts.groupBy("shard", "slot", "source").agg(
            flatten(sorted_parts["words"]).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix as documents with all their columns, one row per epoch in which a document is sampled.

        ``text`` is unchanged if the epoch samples all its words. Otherwise it holds only the sampled words, with
        their original whitespace.
        """
        ranges = sort_array(collect_list(struct("first_word", "n_words")))
        doc_epochs = self.pieces.groupBy("identity", "start", "size", "epoch").agg(
            struct(
                (F.sum("n_words") == col("size")).alias("is_whole"),
                ranges.alias("pieces"),
            ).alias("visit")
        )
        rows = self.docs.select(
            _document_key().alias("identity"), struct("*").alias("row")
        )
        joined = (
            rows.dropDuplicates(["identity"])
            .join(doc_epochs, "identity")
            .withColumn("text", col("row.text"))
        )

        def concat_pieces(words: Column) -> Column:
            return array_join(
                flatten(
                    transform("visit.pieces", lambda piece: _slice_words(piece, words))
                ),
                "",
            )

        text = when(col("visit.is_whole"), col("text")).otherwise(
            let(_extract_words(WORD_WITH_SPACE_PATTERN), concat_pieces)
        )
        return joined.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def _extract_words(pattern: str) -> Column:
    return regexp_extract_all("text", lit(pattern), 0)


def _slice_words(piece: Column, words: Column) -> Column:
    return F.slice(
        words, (piece["first_word"] + 1).cast("int"), piece["n_words"].cast("int")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mixture:
    """Plan a mix that samples words from each ``source`` of ``docs`` in proportion to its ``weight`` in ``weights``.

    Any share that a source cannot supply within ``max_epochs`` is redistributed to the others by weight. Each source
    contributes its target rounded to a whole word, and no word is sampled more than ``max_epochs`` times.

    Null is treated as a regular source. Sources without a positive, finite weight are excluded, and multiple weights
    for a source are summed. A null or empty text has size 0 and is never sampled. A text longer than a block spans
    several blocks. Rows with a null or duplicate ``doc_id`` count as separate documents. Other columns are ignored.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        docs.select(
            _source_key().alias("stream"),
            _document_key().alias("identity"),
            size.alias("size"),
        )
    )
    targets = _compute_source_targets(doc_sizes, weights, settings)

    sort_keys = [xxhash64(lit(settings.seed), "identity"), "identity"]
    cumulative = add_running_totals(
        doc_sizes, sort_keys, {"words": col("size")}, by=["stream"]
    )
    packed = materialize(
        cumulative.selectExpr(
            "stream", "identity", "size", "words_upto - size AS start"
        )
    )
    shard_counts = materialize(_compute_shard_counts(targets, settings))
    slots = _assign_slots(shard_counts, settings)
    release(doc_sizes, shard_counts)

    length = settings.block_words
    spanned_blocks = expr(
        f"explode(sequence(start div {length}, (start + size - 1) div {length}))"
    )
    doc_slots = (
        packed.filter("size > 0")
        .withColumn("block", spanned_blocks)
        .join(slots, ["stream", "block"])
    )
    pieces = doc_slots.withColumn(
        "first_word", expr(f"greatest(block * {length} - start, 0)")
    ).withColumn(
        "n_words", expr(f"least(block * {length} + length - start, size) - first_word")
    )
    return Mixture(docs, targets, packed, pieces.filter("n_words > 0").drop("length"))
