"""Weighted mixing of sources, sampled in blocks of a fixed number of words.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. A source is sampled for each slot of each output shard, so a shard's source counts are
   multinomial. The few draws that exceed a source's quota are reassigned to sources below quota,
   which makes the totals exact.
3. A source's n-th draw is mapped to one of its blocks by a pseudorandom permutation that changes
   on each pass over the source, so no block repeats until all the others have been used.
4. Draws and blocks are joined on the block index.

All randomness comes from hashing the seed and the row, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline import tuning
from curbline.functions.fields import unique_column_name
from curbline.llm.columns import long_array_literal, range_index, word_count, words
from curbline.llm.corpus import KEY_COLUMNS, Corpus
from curbline.llm.stages import broadcast_or_shuffle_join, stage
from curbline.scratch import Measured

Weights = Mapping[str | None, float]

# Each source needs a weight and a row in the plan that is broadcast to all tasks.
MAX_SOURCES = 100_000

_SHUFFLE_ROUNDS = 48
_UNIFORM_HASH_BITS = 48


def cyclic_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns weights to the sorted sources by cycling through `pattern`."""
    return lambda sources: dict(zip(sources, cycle(pattern), strict=False))


def allocate_capped_shares(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        shares[i] = min(
            Fraction(caps[i]), remaining * positive_weights[i] / remaining_weight
        )
        remaining = remaining - shares[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return shares


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed pseudorandom permutation of 0 to `size - 1`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - current, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(long_array_literal(range(_SHUFFLE_ROUNDS)), index, swap_or_not)


@dataclass(frozen=True)
class Mix:
    """A weighted mixture of corpus sources, available as a report, blocks or whole documents.

    Attributes:
        sources: Each `source` with its ID (`number`), its `source_size` and `target` in words, and
            the target rounded to the nearest word (`wanted`).
        layout: Each input row's key, `doc_id`, source `number`, `size`, and `offset` in its source.
        draws: Each `shard` and `slot`, with its source `number`, `block` and `length` in words.
    """

    corpus: Corpus
    block_words: int
    sources: DataFrame
    layout: DataFrame
    draws: Measured

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weights: Weights | Callable[[Sequence[str | None]], Weights],
        total_words: int | None = None,
        most_passes: int = 3,
        block_words: int = 2048,
        shard_blocks: int = 1024,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix of `total_words` words, defaulting to the corpus word count.

        Words are delimited by ASCII whitespace. The total is allocated to sources by weight, with
        each source capped at `most_passes` times its size. Each source contributes its target,
        rounded to the nearest word.

        Args:
            docs: A DataFrame with `doc_id`, `text` and `source` columns.
            weights: A mapping from source to weight, where missing sources have weight 0, or a
                function that builds the mapping from the sources sorted by code point.

        Null is treated as a regular source and sorts last. Texts without words are never sampled,
        and sources without words have target 0. Duplicate rows are counted separately. More than
        `MAX_SOURCES` sources raises an error. See `curbline.llm` for other edge cases.
        """
        spark = docs.sparkSession
        corpus = Corpus.of(docs, ("text", "source"))
        doc_sizes = stage(
            corpus.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        )
        totals = doc_sizes.frame.groupBy("source").agg(F.count("*"), F.sum("size"))
        source_stats = sorted(
            totals.take(MAX_SOURCES + 1), key=lambda row: (row[0] is None, row[0])
        )
        if len(source_stats) > MAX_SOURCES:
            raise ValueError(f"group the sources into at most {MAX_SOURCES}")
        names, row_counts, sizes = (
            [source[field] for source in source_stats] for field in range(3)
        )

        weights = weights(names) if callable(weights) else weights
        targets = allocate_capped_shares(
            sum(sizes) if total_words is None else total_words,
            [weights.get(name, 0) for name in names],
            [most_passes * size for size in sizes],
        )
        target_words = list(map(round, targets))
        plan = {
            "source": pa.array(names, "string"),
            "number": pa.array(range(len(names)), "int32"),
            "source_size": pa.array(sizes, "int64"),
            "target": pa.array(map(float, targets), "double"),
            "wanted": pa.array(target_words, "int64"),
        }
        sources = F.broadcast(spark.createDataFrame(pa.table(plan)))
        with_plan = doc_sizes.frame.join(
            sources, doc_sizes.frame.source.eqNullSafe(sources.source)
        )
        sort_key = _hash_to_uniform(F.lit(seed), *KEY_COLUMNS)
        layout = _assign_offsets(
            with_plan.select(*KEY_COLUMNS, "doc_id", "number", "size"),
            row_counts,
            sort_key,
        )
        draws = _sample_blocks(
            spark, sizes, target_words, block_words, shard_blocks, seed
        )
        return cls(corpus, block_words, sources, stage(layout).frame, stage(draws))

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` per input row.

        `taken` is the number of the row's words in the sampled blocks, including repeats.
        """
        return self._taken().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the sampled blocks: one row per `shard` and `slot`, with `source` and `tokens`.

        Only a source's final block and the last block drawn from it can be partial.
        """
        spans = (
            self._pieces()
            .where("start < end")
            .groupBy(*KEY_COLUMNS, "number")
            .agg(
                F.collect_list(
                    F.struct("shard", "slot", "offset", "start", "end")
                ).alias("cuts")
            )
        )
        slice_expr = """transform(cuts, c -> struct(c.shard, c.slot, c.offset,
            slice(words, int(c.start) + 1, int(c.end - c.start)) AS part))"""
        sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "part")))
        return (
            self.corpus.distinct()
            .select("text")
            .join(spans, KEY_COLUMNS)
            .select(
                "number",
                "cuts",
                F.explode(F.array(words(F.col("text")))).alias("words"),
            )
            .select("number", F.inline(F.expr(slice_expr)))
            .groupBy("shard", "slot", "number")
            .agg(F.flatten(sorted_parts["part"]).alias("tokens"))
            .join(self.sources, "number")
            .select("shard", "slot", "source", "tokens")
        )

    def documents(self, tolerance: float = 0.01) -> DataFrame:
        """Return the mix rounded to whole input rows.

        Each row appears once per full pass over its source. The final, partial pass is filled in
        priority order: fully sampled rows first and unsampled rows last. A row split by a block
        boundary ranks among the first with probability equal to the fraction of its words sampled.

        Each source is within a relative `tolerance` of its target or, failing that, within half the
        length of the shortest row that did not fit.
        """
        passes = F.expr("wanted div source_size")
        remainder = F.expr("wanted % source_size")
        sampled_fraction = F.col("taken") / F.col("size") - passes
        priority = (
            1 - sampled_fraction + _hash_to_uniform("lane", "place", *KEY_COLUMNS)
        ) / 2
        tolerance_words = tolerance * F.col("wanted")
        quota_cols = {
            "passes": passes,
            "rest": remainder,
            "slack": tolerance_words,
            "turn": priority,
        }
        rows = self._taken().where("size > 0").withColumns(quota_cols)
        filled = _fill_remaining_quota(
            rows.select(
                *KEY_COLUMNS, "number", F.col("size").alias("length"), *quota_cols
            )
        )

        num_copies = F.sum(F.col("passes") + F.col("kept").cast("int")).alias("times")
        copies_col = unique_column_name(self.corpus.rows, "copies")
        with_copies = self.corpus.distinct().annotate(
            stage(filled.groupBy(*KEY_COLUMNS).agg(num_copies).where("times > 0")),
            lambda counts: {copies_col: F.sequence(F.lit(1), counts.times)},
        )
        return with_copies.withColumn(copies_col, F.explode(copies_col)).drop(
            copies_col
        )

    def _taken(self) -> DataFrame:
        """Return each layout row with its source's plan and its sampled word count (`taken`)."""
        sampled_words = F.sum(F.greatest(F.col("end") - F.col("start"), F.lit(0)))
        return (
            self._pieces()
            .groupBy("lane", "place", *KEY_COLUMNS, "doc_id", "number", "size")
            .agg(sampled_words.alias("taken"))
            .join(self.sources, "number")
        )

    def _pieces(self) -> DataFrame:
        """Return one row per document and overlapping block, left-joined to that block's draws.

        A draw covers the document's words in `[start, end)`, which is empty unless `start < end`.
        """
        length = self.block_words
        block_range = f"sequence(offset div {length}, (offset + greatest(size - 1, 0)) div {length})"
        block_start = F.col("block") * length - F.col("offset")
        doc_blocks = self.layout.withColumn("block", F.explode(F.expr(block_range)))
        return (
            broadcast_or_shuffle_join(
                doc_blocks, self.draws, ["number", "block"], "left"
            )
            .withColumn("start", F.greatest(block_start, F.lit(0)))
            .withColumn("end", F.least(block_start + F.zeroifnull("length"), "size"))
        )


def _fill_remaining_quota(docs: DataFrame) -> DataFrame:
    """Greedily mark rows as `kept`, in `turn` order, to fill each source's word quota (`rest`).

    Each iteration selects rows until one's `length` does not fit. Later iterations try shorter rows
    while the source's shortfall exceeds its `slack`. Large sources need only one iteration.
    """
    is_selected = F.col("kept")
    length = F.col("length")
    size = F.col("size")
    shortfall = F.max("rest") - F.sum(F.when(is_selected, length).otherwise(0))
    min_length = F.min(F.when(~is_selected, length))
    can_improve = (shortfall > F.max("slack")) & (min_length < 2 * shortfall)
    capacity = F.when(can_improve, F.greatest(shortfall, min_length)).otherwise(0)

    docs = docs.withColumn("kept", F.lit(False))
    while True:
        docs = stage(docs).frame
        by_source = {
            n: state
            for n, *state in docs.groupBy("number")
            .agg(F.count("*"), capacity)
            .collect()
        }
        states = (
            by_source.get(source_id, (0, 0))
            for source_id in range(max(by_source, default=0) + 1)
        )
        row_counts, capacities = zip(*states, strict=True)
        if not any(capacities):
            return docs
        candidate_size = F.when(
            ~is_selected & (length <= _lookup_by_source(capacities)), length
        ).otherwise(0)
        with_offsets = _assign_offsets(
            docs.withColumn("size", candidate_size), row_counts, F.col("turn")
        )
        fits = (size > 0) & (F.col("offset") + size <= _lookup_by_source(capacities))
        docs = with_offsets.withColumn("kept", is_selected | fits).select(docs.columns)


def _assign_offsets(
    docs: DataFrame, row_counts: Sequence[int], sort_key: Column
) -> DataFrame:
    """Add each row's `offset` in its source, its bucket (`lane`) and its row number (`place`).

    `lane` and `place` together identify a row. `sort_key` must be spread over [0, 1). Each source
    is range-partitioned into buckets in proportion to its row count, so a large source's cumulative
    sum is computed by many tasks. Only one total per bucket is collected to the driver.
    """
    max_splits = tuning.get_max_splits(docs.sparkSession)
    total_rows = sum(row_counts)
    num_buckets = [math.ceil(max_splits * count / total_rows) for count in row_counts]
    first_buckets = _start_offsets(num_buckets)
    bucketed = docs.withColumn(
        "lane",
        _lookup_by_source(first_buckets)
        + F.floor(sort_key * _lookup_by_source(num_buckets)),
    )
    sizes = dict(bucketed.groupBy("lane").sum("size").collect())
    offsets = [
        offset
        for first, count in zip(first_buckets, num_buckets, strict=True)
        for offset in _start_offsets(
            sizes.get(bucket, 0) for bucket in range(first, first + count)
        )
    ]
    window = Window.partitionBy("lane").orderBy(sort_key, *KEY_COLUMNS)
    running_total = F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0))
    offset = (
        long_array_literal(offsets)[F.col("lane").cast("int")]
        + running_total
        - F.col("size")
    )
    return bucketed.withColumns(
        {"place": F.row_number().over(window), "offset": offset}
    )


def _sample_blocks(
    spark: SparkSession,
    sizes: Sequence[int],
    target_words: Sequence[int],
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign blocks to slots until each source reaches its `target_words`. `sizes` are in words."""
    block_counts = [max(-(-size // block_words), 1) for size in sizes]
    passes = (
        divmod(target, max(size, 1))
        for target, size in zip(target_words, sizes, strict=True)
    )
    quotas = [
        full_passes * count - (-remainder // block_words)
        for (full_passes, remainder), count in zip(passes, block_counts, strict=True)
    ]
    slots = _assign_slots(spark, quotas, shard_blocks, seed).withColumns(
        {
            "size": _lookup_by_source(sizes),
            "wanted": _lookup_by_source(target_words),
            "blocks": _lookup_by_source(block_counts),
        }
    )
    pass_idx = F.expr("draw div blocks")
    position = F.expr("draw % blocks")
    full_blocks = F.expr(f"size div {block_words}")
    key = F.xxhash64(F.lit(seed), "number", pass_idx)
    # A source's partial block stays last in each pass, so the word count before any draw is known.
    block = F.when(
        position < full_blocks, permute_index(position, full_blocks, key)
    ).otherwise(position)
    remaining = (
        F.least("size", F.col("wanted") - pass_idx * F.col("size"))
        - position * block_words
    )
    length = F.least(remaining, F.lit(block_words))
    return slots.select(
        "shard", "slot", "number", block.alias("block"), length.alias("length")
    )


def _assign_slots(
    spark: SparkSession, quotas: Sequence[int], shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each `shard` and `slot` a source `number` and a `draw` index within that source."""
    random_value = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(sum(quotas), 1)))
    slots = spark.range(sum(quotas)).select(
        F.expr(f"id div {shard_blocks}").alias("shard"),
        F.expr(f"id % {shard_blocks}").alias("slot"),
        range_index(random_value, _start_offsets(quotas)[1:]).alias("number"),
    )
    running_total = F.sum("count").over(Window.partitionBy("number").orderBy("shard"))
    counts = stage(
        slots.groupBy("shard", "number")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    index_in_shard = (
        F.row_number().over(Window.partitionBy("shard", "number").orderBy("slot")) - 1
    )
    slots = broadcast_or_shuffle_join(slots, counts, ["shard", "number"]).withColumn(
        "draw", F.col("before") + index_in_shard
    )

    totals = dict(counts.frame.groupBy("number").sum("count").collect())
    draw_counts = [totals.get(source_id, 0) for source_id in range(len(quotas))]
    excess = [count - quota for count, quota in zip(draw_counts, quotas, strict=True)]
    surplus_offsets, shortfall_offsets = (
        _start_offsets(max(sign * n, 0) for n in excess) for sign in (1, -1)
    )
    over_quota = F.col("draw") - _lookup_by_source(quotas)
    surplus_idx = F.col("spare")
    reassigned_source = F.when(
        surplus_idx.isNotNull(), range_index(surplus_idx, shortfall_offsets[1:])
    )
    return (
        slots.withColumn(
            "spare",
            F.when(over_quota >= 0, _lookup_by_source(surplus_offsets) + over_quota),
        )
        .withColumn("number", F.coalesce(reassigned_source, "number"))
        .withColumn(
            "draw",
            F.coalesce(
                _lookup_by_source(draw_counts)
                + surplus_idx
                - _lookup_by_source(shortfall_offsets),
                "draw",
            ),
        )
        .select("shard", "slot", "number", "draw")
    )


def _hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(*columns), 64 - _UNIFORM_HASH_BITS)
        / 2.0**_UNIFORM_HASH_BITS
    )


def _lookup_by_source(values: Sequence[int]) -> Column:
    return F.get(long_array_literal(values), "number")


def _start_offsets(lengths: Iterable[int]) -> list[int]:
    return list(accumulate(lengths, initial=0))[:-1]
