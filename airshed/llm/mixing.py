"""Mix sources to target weights by sampling fixed-length word blocks, using only built-in Spark functions.

1. Each source's documents are concatenated and split into blocks.
2. Each source gets enough draws to reach its target. Every draw is assigned to a random output shard,
   so a source's per-shard counts are multinomial given its total. Sampling the counts independently
   would miss small targets and exceed the epoch limit.
3. A source's draws are numbered consecutively across shards. Draw ``k`` selects the block at index
   ``k`` of a pseudo-random permutation, which differs for each source and epoch.
4. Slots are joined to blocks on source and block index.

Only sizes and indexes are shuffled until text is requested. No step moves a whole source into one task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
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
    when,
    xxhash64,
)

from airshed.llm.corpus import (
    WORD_PATTERN,
    drop_duplicate_rows,
    bind_once,
    document_join_key,
    text_or_empty,
)
from airshed.llm.offsets import with_running_total
from airshed.operators.joins import join_dimension
from airshed.operators.ordering import ALL_ROWS, take_ordered_rows
from airshed.operators.reshape import unique_column_name
from airshed.operators.sizing import shuffle_partitions
from airshed.workspace import materialize

_DRAWS_PER_CHUNK = 1 << 16
_SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class Recipe:
    """Sampling settings. ``budget`` is a multiple of the corpus word count; ``max_epochs`` caps passes per source."""

    budget: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 1024
    blocks_per_shard: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for ``corpus``, with several views of the sampled data."""

    corpus: DataFrame
    sizes: DataFrame
    targets: DataFrame
    spans: DataFrame

    def passages(self) -> DataFrame:
        """Return the document spans in each ``shard`` and ``slot``, each filling ``n_words`` from ``position``."""
        return self.spans.select(
            "shard",
            "slot",
            "position",
            "origin.source",
            "epoch",
            "key.doc_id",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken``, including repeats."""
        sampled_counts = self.spans.groupBy("key").agg(F.sum("n_words").alias("taken"))
        doc_usage = join_dimension(self.sizes, self.targets, ["origin"]).join(
            sampled_counts, "key", "left"
        )
        return doc_usage.selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "origin.source",
        )

    def blocks(self) -> DataFrame:
        """Return the ``text`` for each ``shard`` and ``slot`` as space-separated words."""
        doc_spans = collect_list(
            struct("shard", "slot", "position", "first_word", "n_words")
        ).alias("wanted")
        texts = self.corpus.select(document_join_key().alias("key"), "text").join(
            self.spans.groupBy("key").agg(doc_spans), "key"
        )

        def extract_passages(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                return span.withField(
                    "text",
                    array_join(F.slice(words, span.first_word + 1, span.n_words), " "),
                )

            return transform("wanted", with_text)

        passages = texts.select(
            inline(
                bind_once(
                    regexp_extract_all("text", lit(WORD_PATTERN), 0), extract_passages
                )
            )
        )
        sorted_texts = sort_array(collect_list(struct("position", "text")))["text"]
        return passages.groupBy("shard", "slot").agg(
            array_join(sorted_texts, " ").alias("text")
        )

    def documents(self) -> DataFrame:
        """Return a full corpus row each time its middle word is sampled, which rounds to whole documents without bias."""
        key_col = unique_column_name(self.corpus, "key")
        copies_col = unique_column_name(self.corpus, "copies")
        midpoint_spans = self.spans.filter(
            "size DIV 2 BETWEEN first_word AND first_word + n_words - 1"
        )
        copy_counts = midpoint_spans.groupBy(col("key").alias(key_col)).agg(
            F.count("*").alias(copies_col)
        )
        sampled = self.corpus.withColumn(key_col, document_join_key()).join(
            copy_counts, key_col
        )
        return sampled.withColumn(key_col, explode(sequence(lit(1), copies_col))).drop(
            key_col, copies_col
        )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, with sources in code point order, null last."""
    ranked = take_ordered_rows(
        documents.select("source").distinct(), [asc_nulls_last("source")], ALL_ROWS
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("row_no") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: Recipe = Recipe()
) -> MixPlan:
    """Allocate the budget across sources by ``weights`` (``source``, ``weight``) and sample the blocks.

    Budget that a source can't fill within ``max_epochs`` is redistributed to the others. Each source's
    last draw is truncated to meet its target to the nearest word. The result is deterministic.

    A null source is treated like any other. Sources without a positive weight contribute nothing, nor do
    null or empty texts. Rows are deduplicated on id and text; ids may be null. Other columns are
    ignored, and empty input produces an empty mix.
    """
    corpus = drop_duplicate_rows(documents)
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    sizes = materialize(
        corpus.select(
            document_join_key().alias("key"),
            _null_safe_source_key(),
            word_count.alias("size"),
        ),
        "sizes",
    )
    source_sizes = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    targets, total_words = _allocate_budget(
        materialize(
            source_sizes.join(positive_weights, "origin", "left").fillna(0), "sources"
        ),
        config,
    )

    n_shards = max(
        1, math.ceil(total_words / (config.block_words * config.blocks_per_shard))
    )
    # Materialize the slots, or Spark would estimate their size from the small counts table and broadcast them.
    slots = materialize(
        _assign_slots(_count_draws_per_shard(targets, n_shards, config), config),
        "slots",
    )
    spans = slots.join(
        _split_into_blocks(sizes, config.block_words), ["origin", "block"]
    ).filter("position < room")
    return MixPlan(
        corpus,
        sizes,
        targets,
        spans.withColumn("n_words", expr("least(n_words, room - position)")),
    )


def permute_index(index: Column, count: Column, seed: Column) -> Column:
    """Map ``index`` through a pseudo-random permutation of ``0 .. count - 1`` determined by ``seed``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table or sort.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_no), count) - position, count)
        return when(
            xxhash64(seed, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("origin")


def _allocate_budget(sources: DataFrame, config: Recipe) -> tuple[DataFrame, float]:
    """Return each source's ``target`` word count and the sum of all targets.

    Uses water-filling: the level, in words per unit of weight, rises until no more sources reach capacity.
    """
    capacity = col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        share = col("weight") * level
        target = least(capacity, share)
        sum_cols = [
            col("source_size"),
            target,
            when(capacity <= share, capacity),
            when(capacity > share, col("weight")),
        ]
        corpus_words, allocated_words, capped_words, uncapped_weight = (
            total or 0 for total in sources.agg(*map(F.sum, sum_cols)).first()
        )
        next_level = (
            (config.budget * corpus_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return (
                sources.select("origin", "source_size", target.alias("target")),
                allocated_words,
            )
        level = next_level


def _split_into_blocks(sizes: DataFrame, block_words: int) -> DataFrame:
    """Split each source into blocks, returning one row per ``block`` and document that overlaps it."""
    doc_offsets = with_running_total(
        sizes.filter("size > 0"), "start", "origin", col("size"), ["key"]
    )
    doc_blocks = doc_offsets.selectExpr(
        "*",
        f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block",
    )
    span_start = f"greatest(start, block * {block_words})"
    span_end = f"least(start + size, (block + 1) * {block_words})"
    return doc_blocks.selectExpr(
        *sizes.columns,
        "block",
        f"{span_start} - block * {block_words} AS position",
        f"int({span_start} - start) AS first_word",
        f"{span_end} - {span_start} AS n_words",
    )


def _count_draws_per_shard(
    targets: DataFrame, n_shards: int, config: Recipe
) -> DataFrame:
    """Return the draw ``count`` per source and ``shard``. A large source's draws are spread across many tasks."""
    block_words = config.block_words
    chunk_size = _DRAWS_PER_CHUNK
    quotas = targets.selectExpr(
        "origin", "source_size", "bigint(round(target)) AS quota"
    ).filter("quota > 0")
    n_draws = f"(quota DIV source_size) * ceil(source_size / {block_words}) + ceil(quota % source_size / {block_words})"
    chunks = quotas.selectExpr(
        "*",
        f"{n_draws} AS draws",
        f"explode(sequence(0L, {n_draws} - 1, {chunk_size})) AS first",
    )
    draws = chunks.repartition(
        shuffle_partitions(chunks), "origin", "first"
    ).selectExpr(
        *quotas.columns,
        f"explode(sequence(first, least(first + {chunk_size}, draws) - 1)) AS ticket",
    )
    shard = pmod(xxhash64("origin", "ticket", lit(config.seed)), lit(n_shards)).cast(
        "int"
    )
    return draws.groupBy(*quotas.columns, shard.alias("shard")).count()


def _assign_slots(draw_counts: DataFrame, config: Recipe) -> DataFrame:
    """Assign a source, ``epoch``, ``block`` and word capacity (``room``) to each ``slot`` of each ``shard``."""
    block_words = config.block_words
    seed = lit(config.seed)
    # Window partitions stay small: one row per shard in the first, about ``blocks_per_shard`` rows in the second.
    cumulative_counts = draw_counts.withColumn(
        "end", F.sum("count").over(Window.partitionBy("origin").orderBy("shard"))
    )
    by_shard = cumulative_counts.repartition(
        shuffle_partitions(cumulative_counts), "shard"
    )
    draws = by_shard.selectExpr("*", "explode(sequence(end - count, end - 1)) AS draw")
    slot_window = Window.partitionBy("shard").orderBy(
        xxhash64(seed, "draw", "origin"), "origin", "draw"
    )
    slots = draws.withColumns(
        {
            "slot": row_number().over(slot_window) - 1,
            "epoch": expr(f"draw DIV ceil(source_size / {block_words})"),
            "step": expr(f"draw % ceil(source_size / {block_words})"),
        }
    )
    # A source's partial block comes last in every epoch, so the word offset of any draw is known.
    step = col("step")
    n_full_blocks = expr(f"source_size DIV {block_words}")
    permuted_block = permute_index(
        step, n_full_blocks, xxhash64("origin", "epoch", seed)
    )
    capacity = expr(
        f"least({block_words}, quota - epoch * source_size - step * {block_words})"
    )
    block = when(step < n_full_blocks, permuted_block).otherwise(step)
    return slots.select(
        "shard", "slot", "origin", "epoch", block.alias("block"), capacity.alias("room")
    )
