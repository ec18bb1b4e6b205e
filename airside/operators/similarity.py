"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

Strings are given hashed signatures such that any two within the distance threshold share at least one. Only
candidate pairs from an equi-join on the signature are compared. There are two signature schemes:

* *Segments* (Li et al., "Pass-Join", 2011). Split the shorter string into k + 1 segments; k edits leave one intact,
  near its original position. This needs about a dozen signatures per string, regardless of length.
* *Deletions* (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Deleting at most k characters
  from each string makes them equal. This needs far more signatures, but each covers nearly the whole string. It is
  the fallback for high-frequency segments, such as a common first name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from airside.operators.joins import lookup
from airside.scratch import stage

COMMON_SEGMENT_THRESHOLD = 128
# A string of this length has about COMMON_SEGMENT_THRESHOLD deletion variants.
SHORT_TEXT_LENGTH = 16


def find_similar_pairs(
    texts: DataFrame,
    blocking_key: Sequence[str],
    max_edits: int,
    frequency_threshold: int = COMMON_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Find pairs ``text_a`` < ``text_b`` within each block whose edit ``distance`` is at most ``max_edits``.

    ``texts`` must hold distinct rows of the blocking key and ``text``, without nulls. A segment falls back to deletion
    signatures if its frequency exceeds both ``frequency_threshold`` and the estimated deletion variants per string.
    The fallback never changes the result.
    """
    multi_row_blocks = texts.groupBy(*blocking_key).count().filter(col("count") > 1)
    candidate_texts = stage(
        lookup(texts, multi_row_blocks, blocking_key, "left_semi").hint("rebalance")
    )
    index_signatures = _explode_signatures(
        candidate_texts, blocking_key, _index_segments(max_edits)
    )
    probe_signatures = _explode_signatures(
        candidate_texts, blocking_key, _probe_segments(max_edits)
    )
    signature_counts = index_signatures.groupBy(
        "signature", F.length("text").alias("length")
    ).count()
    fallback_threshold = (
        frequency_threshold
        * greatest(col("length") / SHORT_TEXT_LENGTH, lit(1)) ** max_edits
    )
    frequent_signatures = stage(
        signature_counts.filter(col("count") > fallback_threshold).select("signature")
    )

    rare_index, rare_probe = (
        lookup(side, frequent_signatures, "signature", "left_anti")
        for side in (index_signatures, probe_signatures)
    )
    # Size estimates miss the fan-out from exploding signatures, so force a sort-merge join to avoid a broadcast.
    matches = rare_index.hint("merge").join(
        rare_probe.withColumnRenamed("text", "other"), ["signature", *blocking_key]
    )
    candidates = matches.filter("(length(text), text) < (length(other), other)").select(
        *blocking_key, "text", "other"
    )
    if not frequent_signatures.isEmpty():
        # Each string also probes its own segments, so this includes both sides of every skipped pair.
        fallback_texts = (
            lookup(probe_signatures, frequent_signatures, "signature", "left_semi")
            .drop("signature")
            .distinct()
        )
        candidates = candidates.unionByName(
            _find_deletion_candidates(fallback_texts, blocking_key, max_edits)
        )
    scored_pairs = candidates.select(
        *blocking_key,
        least("text", "other").alias("text_a"),
        greatest("text", "other").alias("text_b"),
        levenshtein("text", "other", max_edits).alias("distance"),
    )
    return scored_pairs.filter(col("distance") >= 0).distinct()


def _explode_signatures(
    texts: DataFrame, blocking_key: Sequence[str], segments: Column
) -> DataFrame:
    exploded = texts.withColumn("segment", explode(segments))
    return exploded.select(
        *blocking_key, "text", xxhash64(*blocking_key, "segment").alias("signature")
    )


def _segment_signature(
    length: Column, index: int, num_segments: int, shift: int = 0
) -> Column:
    """Hash segment ``index`` of ``text``, using the segment bounds for a string of ``length``, offset by ``shift``."""
    start, end = (
        floor(length * boundary / num_segments).cast("int")
        for boundary in (index, index + 1)
    )
    return xxhash64(
        length, lit(index), substring("text", start + shift + 1, end - start)
    )


def _index_segments(max_edits: int) -> Column:
    return array(
        *(
            _segment_signature(F.length("text"), index, max_edits + 1)
            for index in range(max_edits + 1)
        )
    )


def _probe_segments(max_edits: int) -> Column:
    """Hash each possible intact segment: some segment i has at most i edits before it and k - i after it."""
    signatures = [
        _segment_signature(F.length("text") - length_diff, index, max_edits + 1, shift)
        for length_diff in range(max_edits + 1)
        for index in range(max_edits + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    return array(*signatures)


def _find_deletion_candidates(
    texts: DataFrame, blocking_key: Sequence[str], max_edits: int
) -> DataFrame:
    """Find ``text``/``other`` pairs that share a deletion variant. Variants are many, so only hash and id are shuffled."""
    texts_with_id = stage(texts.withColumn("id", monotonically_increasing_id()))
    variants = texts_with_id.withColumn("cut", lit(1))
    for _ in range(max_edits):
        # Deletions are applied left to right; a position just past the end is a no-op.
        variants = variants.withColumn(
            "cut", explode(sequence("cut", F.length("text") + 1))
        )
        variants = variants.withColumn("text", overlay("text", lit(""), "cut", 1))
    signatures = variants.select(
        xxhash64(*blocking_key, "text").alias("signature"), "id"
    )
    matches = (
        signatures.hint("merge")
        .join(signatures.toDF("signature", "other_id"), "signature")
        .filter("id < other_id")
    )
    pairs_with_text = lookup(matches.drop("signature").distinct(), texts_with_id, "id")
    other_texts = texts_with_id.withColumnsRenamed({"id": "other_id", "text": "other"})
    return lookup(pairs_with_text, other_texts, ["other_id", *blocking_key]).select(
        *blocking_key, "text", "other"
    )
