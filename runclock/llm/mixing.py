"""Mix sources to target weights using only built-in DataFrame functions.

1. Shuffle each source's documents and pack them into fixed-length blocks.
2. Sample the number of slots each source gets in each output shard.
3. Assign a source's n-th slot the block at index n of a pseudorandom permutation. Each epoch has
   its own permutation, so no block repeats before all others have been used.
4. Join the slots to the blocks by index.

Planning shuffles only ids and sizes. Text is shuffled once, and only when requested.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from runclock.functions.expressions import with_sql_columns, named
from runclock.llm.frames import document_key, filter_by_document_keys, with_prefix_sums
from runclock.operators.skew import join_skewed_groups
from runclock.session import get_shuffle_partitions
from runclock.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_ROUNDS = 64
_TICKETS_PER_ROW = 65_536


@dataclass(frozen=True)
class Mixture:
    """A source mixing plan. ``origin`` wraps the source in a struct to form a null-safe join key.

    Attributes:
        sources: origin, source_size, target, and quota (the target rounded to whole words).
        packed: one row per input row, with origin, document, size, place (index within the
            source) and offset (in words, within the source).
        schedule: one row per output block: shard, slot, origin, epoch, block, and length in words.
    """

    sources: DataFrame
    packed: DataFrame
    schedule: DataFrame
    block_words: int

    def _spans(self) -> DataFrame:
        """Return each output block's document spans, each ``words`` long from offset ``start``."""
        block_words = self.block_words
        block_ids_sql = f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words}))"
        doc_blocks = self.packed.filter("size > 0").select(
            "*", *named(block=block_ids_sql)
        )
        # The schedule grows with the corpus, but compresses so well that Spark would broadcast it.
        spans = with_sql_columns(
            doc_blocks.join(self.schedule.hint("merge"), ["origin", "block"]),
            start=f"greatest(block * {block_words} - offset, 0)",
            position=f"greatest(offset - block * {block_words}, 0)",
        )
        return with_sql_columns(
            spans, words="least(size - start, length - position)"
        ).filter("words > 0")

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        """Return deduplicated (document, text) rows, shuffling only those that have duplicates."""
        duplicate_keys = self.packed.groupBy("document").count().filter("count > 1")
        duplicate_keys = materialize(duplicate_keys.select("document"), "repeated")
        columns = [document_key().alias("document"), "text"]
        if duplicate_keys.isEmpty():
            return docs.select(*columns)
        deduplicated = (
            filter_by_document_keys(docs, duplicate_keys, "semi")
            .select(*columns)
            .distinct()
        )
        return (
            filter_by_document_keys(docs, duplicate_keys, "anti")
            .select(*columns)
            .union(deduplicated)
        )

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        Columns are doc_id, size, source_size, target, taken (including repeats) and source.
        """
        words_taken = (
            self._spans().groupBy("origin", "place").agg(F.sum("words").alias("taken"))
        )
        doc_usage = self.packed.join(words_taken, ["origin", "place"], "left")
        return join_skewed_groups(doc_usage, self.sources, ["origin"]).select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            *named(taken="coalesce(taken, 0)"),
            "origin.source",
        )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with one row per document span in each output block.

        Columns are shard, slot, position (word offset in the block), source, epoch, doc_id,
        start (word offset in the document), words, and text (the words joined by spaces).
        ``docs`` must be the DataFrame used to plan the mix.
        """
        fields = [
            "shard",
            "slot",
            "position",
            "origin.source",
            "epoch",
            "document.doc_id",
        ]
        spans_by_doc = (
            self._spans()
            .groupBy("origin", "place", "document")
            .agg(collect_list(struct(*fields, "start", "words")).alias("spans"))
        )
        tokenised = join_skewed_groups(
            spans_by_doc, self._distinct_texts(docs), ["document"]
        ).select(
            "spans", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("tokens")
        )

        def with_text(span: Column) -> Column:
            tokens = F.slice(
                "tokens", (span["start"] + 1).cast("int"), span["words"].cast("int")
            )
            return span.withField("text", array_join(tokens, " "))

        return tokenised.select(inline(transform("spans", with_text)))

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return one row per output block: shard, slot, source, epoch, words, doc_ids, text."""
        return (
            self.pieces(docs)
            .groupBy("shard", "slot", "source", "epoch")
            .agg(
                *named(
                    words="sum(words)",
                    parts="sort_array(collect_list(struct(position, doc_id, text)))",
                )
            )
            .select(
                "*", *named(doc_ids="parts.doc_id", text="array_join(parts.text, ' ')")
            )
            .drop("parts")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``docs`` (doc_id, text, source) according to ``weights`` (source, weight).

    The mix contains ``share`` times the corpus word count. Each source is capped at ``max_epochs``
    times its size, and any shortfall is redistributed to the others by weight. Every source meets
    its target to the nearest word, so the last block of an epoch or of a source may be shorter
    than ``block_words``. The plan depends on ``seed`` and is independent of partitioning.

    Null or empty texts have size 0 and are never sampled. Null sources and ids are treated as
    ordinary values. Duplicate rows are each included. Sources without a positive weight are not
    sampled, and multiple weights for a source are summed. Other columns are ignored, and empty
    input produces an empty mix.
    """
    if min(block_words, shard_blocks, max_epochs) < 1 or share < 0:
        raise ValueError(
            "block, shard and epoch counts must be positive, and share not negative"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        _source_join_key(), document_key().alias("document"), word_count.alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("draw", xxhash64("document", lit(seed))), "sizes"
    )
    packed = with_prefix_sums(
        doc_sizes, ["origin"], ["draw", "document"], offset=col("size"), place=lit(1)
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, share, max_epochs), "sources"
    )
    slot_counts = _allocate_shard_slots(sources, block_words, shard_blocks, seed)
    schedule = _assign_blocks(slot_counts, block_words, seed)
    return Mixture(
        sources,
        materialize(packed.drop("draw"), "packed"),
        materialize(schedule, "schedule"),
        block_words,
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    ranked = with_prefix_sums(sources, [], ["unnamed", "source"], rank=lit(1))
    weight = get(
        lit([float(value) for value in cycle]), (col("rank") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0..size-1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the indices
    and swaps each pair based on a hash bit. It works for any size and needs no sort.
    """

    def swap_or_not(current: Column, round_id: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_id), size) - current, size)
        return when(
            xxhash64(key, round_id, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("bigint"), swap_or_not)


def _source_join_key() -> Column:
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count as ``min(cap, scale * weight)`` by water-filling.

    Sources reach their caps in ascending order of cap / weight. Capping each prefix of that order
    and distributing the remainder by weight gives a candidate ``scale``; the maximum is correct.
    """
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = with_sql_columns(
        source_sizes.join(source_weights, "origin", "left"),
        weight="greatest(nanvl(weight, 0), 0)",
        cap=f"source_size * {max_epochs}",
    )
    sources = materialize(sources, "weighted")
    total_target = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active_sources = with_sql_columns(
        sources.filter("weight > 0"), full_at="cap / weight"
    )
    total_weight = active_sources.agg(F.sum("weight")).first()[0] or 0.0
    prefix_sums = with_prefix_sums(
        active_sources,
        [],
        ["full_at", "origin"],
        capped=col("cap"),
        capped_weight=col("weight"),
    )
    uncapped_weight = greatest(total_weight - col("capped_weight"), col("weight"))
    scale = (
        prefix_sums.agg(
            F.max((total_target - col("capped")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), scale * col("weight"))
    quota = least(col("cap"), F.round(target).cast("bigint"))
    return sources.select(
        "origin", "source_size", target.alias("target"), quota.alias("quota")
    )


def _block_count_sql(word_count_sql: str, block_words: int) -> str:
    return f"(({word_count_sql} + {block_words - 1}) div {block_words})"


def _allocate_shard_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Compute the number of ``slots`` each source gets in each ``shard``.

    The counts are multinomial samples conditioned on each source's total matching its quota;
    unconstrained sampling would miss small targets and exceed the epoch limit. Each source gets
    one index (``ticket``) per required block, and a random permutation maps these to shards.
    """
    block_counts = with_sql_columns(
        sources.filter("quota > 0"),
        tickets=f"quota div source_size * {_block_count_sql('source_size', block_words)}"
        f" + {_block_count_sql('quota % source_size', block_words)}",
    )
    total_blocks = block_counts.agg(F.sum("tickets")).first()[0] or 1
    source_offsets = with_prefix_sums(
        block_counts, [], ["origin"], first_ticket=col("tickets")
    )
    batches = source_offsets.select(
        "*", *named(book=f"explode(sequence(0L, tickets - 1, {_TICKETS_PER_ROW}L))")
    )
    num_partitions = get_shuffle_partitions(sources.sparkSession)
    explode_batch_sql = (
        f"explode(sequence(book, least(book + {_TICKETS_PER_ROW}, tickets) - 1))"
    )
    slots = batches.repartition(num_partitions, "origin", "book").select(
        "*", *named(ticket=explode_batch_sql)
    )
    permuted_index = permute(
        col("first_ticket") + col("ticket"), lit(total_blocks), lit(seed)
    )
    sharded = with_sql_columns(
        slots.withColumn("seat", permuted_index), shard=f"seat div {shard_blocks}"
    )
    return sharded.groupBy("shard", "origin", "source_size", "quota").agg(
        *named(slots="count(*)")
    )


def _assign_blocks(slot_counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign a block to each slot. A source's partial block always comes last in the epoch."""
    slot_offsets = with_prefix_sums(
        slot_counts, ["origin"], ["shard"], first_draw=col("slots")
    )
    blocks_per_epoch_sql = _block_count_sql("source_size", block_words)
    # The input is small but explodes into many rows, so its partitions must not be coalesced.
    slots = slot_offsets.repartition(
        get_shuffle_partitions(slot_counts.sparkSession), "shard"
    ).select("*", *named(draw="explode(sequence(first_draw, first_draw + slots - 1))"))
    slots = with_sql_columns(
        slots,
        epoch=f"int(draw div {blocks_per_epoch_sql})",
        turn=f"draw % {blocks_per_epoch_sql}",
        full_blocks=f"source_size div {block_words}",
    )
    index_in_epoch = col("turn")
    full_blocks = col("full_blocks")
    permuted_index = permute(
        index_in_epoch, full_blocks, xxhash64("origin", "epoch", lit(seed))
    )
    remaining_words_sql = (
        f"least(source_size, quota - epoch * source_size) - turn * {block_words}"
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("origin", "draw", lit(seed)), "origin", "draw"
    )
    return slots.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "origin",
        "epoch",
        when(index_in_epoch < full_blocks, permuted_index)
        .otherwise(index_in_epoch)
        .alias("block"),
        *named(length=f"least({block_words}, {remaining_words_sql})"),
    )
