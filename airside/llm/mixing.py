"""Mix sources to target weights with Sainte-Laguë apportionment, using only built-in Spark functions.

The mix consists of blocks with a fixed word count. A source's blocks get the quotients target / 1, target / 3,
target / 5 and so on, and the highest quotients across all sources are allocated the seats (positions in the mix).
Consecutive seats form a shard, so each shard has an integer quota per source, and any prefix of the shards is also
a proportional mix.

The seed determines which documents fill the quotas. Each source's documents are shuffled, concatenated, repeated
once per epoch and split into blocks, which are assigned to the source's seats in order. No document is repeated
until every document in its source has been used once, and at most one per source is truncated.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from airside.llm.documents import (
    WHITE_SPACE,
    long_id,
    row_struct,
    sanitize_text,
    with_text,
    word_count,
)
from airside.operators.joins import find_hot_keys, lookup
from airside.operators.ordered import OrderedGroups, number_rows, running_sum
from airside.operators.sampling import repeat_rows
from airside.reporting import log_metrics
from airside.scratch import stage

# Reduce the block size until the smallest target spans this many blocks, unless the total would exceed FINE_BLOCKS.
BLOCKS_PER_TARGET = 256
FINE_BLOCKS = 2**20


def cycle_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, ordering sources by code point with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return sources.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


class CorpusMix:
    """A mix of documents weighted by ``source``, with a word budget of ``share`` times the input word count.

    ``weights`` has one ``weight`` per ``source``. Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed to the other sources by weight. Only sizes and ids are shuffled, never text.

    Null is treated as a regular source. Sources without a positive weight and empty or null texts contribute
    nothing. Duplicate rows (same source, id and text) are all counted, and their sampled words are split evenly
    between them. An empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 2,
        max_block_words: int = 2048,
        blocks_per_shard: int = 4096,
        seed: int = 0,
    ):
        if share < 0 or min(max_epochs, max_block_words, blocks_per_shard) < 1:
            raise ValueError(
                "The share must not be negative, and epochs, blocks and shards must be positive"
            )
        self._docs = docs
        self._max_epochs = max_epochs
        self._seed = seed
        doc_sizes = docs.select(
            _source_key(), self._draw(), long_id(), word_count().alias("size")
        )
        unique_docs = stage(
            doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("copies"))
        )
        self._hot = find_hot_keys(unique_docs, "origin")
        self._targets = _with_targets(
            _compute_source_sizes(unique_docs, weights), share, max_epochs
        )

        targets = self._targets.filter(col("target") > 0)
        budget, min_target = targets.agg(
            zeroifnull(F.sum("target")), zeroifnull(F.min("target"))
        ).first()
        preferred_block_words = max(
            1, int(min_target / BLOCKS_PER_TARGET), math.ceil(budget / FINE_BLOCKS)
        )
        self.block_words = min(max_block_words, preferred_block_words)
        num_seats = round(budget / self.block_words)
        block_limits = targets.withColumn(
            "blocks", ceil(max_epochs * col("source_size") / self.block_words)
        )
        self._seats = apportion_blocks(block_limits, num_seats).withColumn(
            "shard", expr(f"(seat - 1) div {blocks_per_shard}")
        )

        length = col("size") * col("copies")
        cumulative = OrderedGroups(
            unique_docs, ["origin"], ["draw", "doc_id", "size"]
        ).scan(reach=running_sum(length))
        self._line = self._by_source(
            cumulative.withColumn("offset", col("reach") - length), self._targets
        )
        log_metrics("mix", words=budget, block_words=self.block_words, blocks=num_seats)

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` allocated per ``shard`` and ``source``."""
        return self._seats.groupBy("shard", "origin.source").agg(
            count("*").alias("blocks")
        )

    def pieces(self) -> DataFrame:
        """Return each ``shard``'s segments: a ``start`` and ``length`` in words per document and ``epoch``.

        Word offsets run continuously across the copies of a duplicate row.
        """
        selected = self._overlaps().filter(isnotnull("shard") & (col("length") > 0))
        by_segment = selected.groupBy(
            "shard", "origin.source", "doc_id", "draw", "epoch"
        )
        return by_segment.agg(
            F.min("start").alias("start"), F.sum("length").alias("length")
        ).drop("draw")

    def ledger(self) -> DataFrame:
        """Return each row's ``size``, source size, source ``target``, words ``taken`` and first ``shard``."""
        by_doc = self._overlaps().groupBy(
            "origin", "draw", "doc_id", "size", "copies", "source_size", "target"
        )
        sampled = when(isnotnull("shard"), col("length")).otherwise(0)
        totals = by_doc.agg(
            F.sum(sampled).alias("words"),
            F.min(when(sampled > 0, col("shard"))).alias("shard"),
        )
        exploded = totals.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        words_per_copy = expr("(words + copy) div copies").alias("taken")
        return exploded.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_per_copy,
            "origin.source",
            "shard",
        )

    def documents(self) -> DataFrame:
        """Return the input rows, repeated as often as they are sampled and truncated when partially sampled.

        Comparing a row's hash with its source's cutoff determines whether it is in the final epoch, so the join
        needs only one cutoff row per source.
        """
        joined = self._by_source(
            self._docs.select(_source_key(), self._draw(), row_struct()), self._stops()
        )
        row_hash = col("draw")
        cutoff_hash = col("stop_draw")
        full_copies = col("epochs") + (row_hash < cutoff_hash).cast("int")
        total_copies = full_copies + (
            (row_hash == cutoff_hash) & (col("stop_words") > 0)
        ).cast("int")
        selected = joined.filter(
            (total_copies > 0) & sanitize_text("row.text").rlike(f"[^{WHITE_SPACE}]")
        )
        truncated = with_text(
            col("row"),
            _truncate_words(col("row.text"), col("stop_words")),
            self._docs.columns,
        )
        repeated = selected.withColumn("epoch", explode(sequence(lit(1), total_copies)))
        return repeated.select(
            when(col("epoch") > full_copies, truncated)
            .otherwise(col("row"))
            .alias("row")
        ).select("row.*")

    def _draw(self) -> Column:
        return xxhash64(lit(self._seed), long_id(), sanitize_text()).alias("draw")

    def _by_source(self, df: DataFrame, sources: DataFrame) -> DataFrame:
        return lookup(df, sources, "origin", hot=self._hot, spread_by=["draw"])

    def _overlaps(self) -> DataFrame:
        """Return each document's span in every block it overlaps, with the block's ``shard`` if it was allocated."""
        doc_epochs = self._line.withColumn(
            "epoch", explode(sequence(lit(0), lit(self._max_epochs - 1)))
        )
        epoch_offset = col("epoch") * col("source_size")
        spans = doc_epochs.withColumns(
            {"first": epoch_offset + col("offset"), "end": epoch_offset + col("reach")}
        )
        blocks = expr(
            f"sequence(first div {self.block_words}, greatest(first, end - 1) div {self.block_words})"
        )
        block_start = col("block") * self.block_words
        overlap_start = greatest("first", block_start)
        overlap_end = least("end", block_start + self.block_words)
        doc_blocks = spans.withColumn("block", explode(blocks))
        joined = lookup(
            doc_blocks,
            self._seats.select("origin", "block", "shard"),
            ["origin", "block"],
            "left",
        )
        return joined.withColumns(
            {
                "start": overlap_start - col("first"),
                "length": overlap_end - overlap_start,
            }
        )

    def _stops(self) -> DataFrame:
        """Return each sampled source's number of full ``epochs`` and the cutoff document and word of the next one."""
        allocations = self._seats.groupBy("origin").agg(
            (count("*") * self.block_words).alias("words")
        )
        doc_offsets = self._by_source(self._line, allocations)
        doc_offsets = doc_offsets.withColumn(
            "words", least("words", self._max_epochs * col("source_size"))
        )
        remainder = col("words") % col("source_size")
        cutoffs = doc_offsets.filter(
            (col("offset") <= remainder) & (remainder < col("reach"))
        ).select(
            "origin",
            expr("words div source_size").alias("epochs"),
            col("draw").alias("stop_draw"),
            F.round((remainder - col("offset")) / col("copies"))
            .cast("int")
            .alias("stop_words"),
        )
        return stage(cutoffs)


def apportion_blocks(sources: DataFrame, num_seats: int) -> DataFrame:
    """Allocate seats by the Sainte-Laguë method to sources with an ``origin``, a ``target`` and a ``blocks`` limit.

    Returns the selected blocks, numbered from 0 within each source, each with its 1-based ``seat``. Ties go to
    the source that sorts first.
    """
    blocks = repeat_rows(
        sources.select("origin", "target", "blocks"), "blocks", "number"
    )
    quotient = col("target") / (2 * col("number") - 1)
    candidates = blocks.select(
        "origin", (col("number") - 1).alias("block"), quotient.alias("quotient")
    )
    return number_rows(
        candidates, [desc("quotient"), "origin", "block"], "seat"
    ).filter(col("seat") <= num_seats)


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _compute_source_sizes(unique_docs: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = unique_docs.groupBy("origin").agg(
        F.sum(col("size") * col("copies")).alias("source_size")
    )
    weighted = lookup(
        sizes,
        weights.groupBy(_source_key()).agg(F.max("weight").alias("weight")),
        "origin",
        "left",
    )
    return stage(
        weighted.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    limit = (max_epochs * col("source_size")).cast("double")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = limit <= words_per_weight * weight
        unassigned = share * F.sum("source_size") - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        num_capped, remaining, uncapped_weight = sources.agg(
            count_if(is_capped), unassigned, F.sum(when(~is_capped, weight))
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.select(
                "origin",
                "source_size",
                least(limit, words_per_weight * weight).alias("target"),
            )
        words_per_weight = max(words_per_weight, remaining / uncapped_weight)
        prev_num_capped = num_capped


def _truncate_words(text: Column, max_words: Column) -> Column:
    words = split(text, f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
    return array_join(F.slice(words, 1, max_words), "")
