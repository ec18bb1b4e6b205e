"""Remove repeated passages using a word-level sparse suffix array.

A *window* is a sequence of ``min_words`` words. Its *minimiser*, or *core*, is the n-gram of ``core_words`` words in
it with the smallest hash. Identical windows have the same minimiser, so only suffixes that start at a minimiser are
indexed: about one word in eighteen.

1. Extract the minimisers and drop those that occur only once, since they cannot start a match.
2. Attach the left and right context covered by each remaining suffix's windows, then sort the suffixes globally.
3. Within each block of the sorted array, compare adjacent suffixes and extend their matches in both directions.
4. A frequent passage spans many blocks, so each block emits its earliest copy of a window for cross-block comparison.

Every duplicate window is found. Cores are compared by 64-bit hashes and context words by 32-bit hashes.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from airside.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    deduplicate_documents,
    document_key_columns,
    limit_arrow_batch_size,
    sanitize_text,
    with_text,
)
from airside.llm.texts import WordBatch, iter_chunks, flatten_bytes, is_run_start
from airside.operators.joins import find_hot_keys, lookup, get_shuffle_partitions
from airside.scratch import stage

SUFFIXES_PER_BATCH = 2**14

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)

_MINIMISER_SCHEMA = (
    "order long, digest long, core long, position int, before int, after int"
)
_SUFFIX_SCHEMA = (
    "order long, digest long, core long, position int, left binary, right binary"
)
_MATCH_SCHEMA = "order long, digest long, start int, end int, repeated boolean, later boolean, seam long"
_DEDUP_RESULT_SCHEMA = "text string, passages array<struct<start: long, end: long>>, repeated_words long, removed_words long"
_DEDUP_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "passages": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "repeated_words": pa.int64(),
        "removed_words": pa.int64(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, core_words: int = 16
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words, within and across documents.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last) and then by position. Words must match exactly,
    but the whitespace between them is ignored. The following columns are added or overwritten:

    * ``passages``: code point ranges of the repeated passages in the original text, including first occurrences;
    * ``repeated_words`` and ``removed_words``: the number of words in those ranges and the number removed.

    Rows with the same id and text are deduplicated to one row. Null, empty and short texts are left unchanged.
    """
    if not 1 <= core_words < min_words:
        raise ValueError("core_words must be at least 1 and less than min_words")
    limit_arrow_batch_size(docs.sparkSession)
    suffix_array = _SparseSuffixArray(min_words, core_words)
    unique_docs = deduplicate_documents(docs)
    minimisers = stage(
        docs.select(*document_key_columns(), sanitize_text().alias("text")).mapInArrow(
            suffix_array.minimisers, _MINIMISER_SCHEMA
        )
    )
    repeated_cores = (
        minimisers.groupBy("core").count().filter(col("count") > 1).select("core")
    )
    candidates = lookup(
        minimisers,
        repeated_cores,
        "core",
        "left_semi",
        find_hot_keys(minimisers, "core"),
    )
    candidates_by_doc = candidates.groupBy(DOCUMENT_KEY).agg(
        collect_set(struct("core", "position", "before", "after")).alias("kept")
    )

    texts = unique_docs.join(candidates_by_doc, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "kept", sanitize_text("row.text").alias("text")
    )
    sort_keys = ["core", "right", "left", *DOCUMENT_KEY, "position"]
    # Set the partition count explicitly: repetitive suffixes compress so well that coalescing would leave one task.
    suffixes = texts.mapInArrow(
        suffix_array.suffixes, _SUFFIX_SCHEMA
    ).repartitionByRange(get_shuffle_partitions(docs), *sort_keys)
    matches = _resolve_boundary_matches(
        suffixes.sortWithinPartitions(*sort_keys).mapInArrow(
            suffix_array.matches, _MATCH_SCHEMA
        )
    )
    matches_by_doc = matches.groupBy(DOCUMENT_KEY).agg(
        collect_list(struct("start", "end", "later")).alias("matches")
    )

    deduplicate_udf = arrow_udf(_deduplicate_texts, _DEDUP_RESULT_SCHEMA)
    matched_text = when(isnotnull("matches"), sanitize_text("row.text"))
    row, dedup_result = col("row"), col("cut")
    deduplicated = unique_docs.join(matches_by_doc, DOCUMENT_KEY, "left").select(
        row, deduplicate_udf(matched_text, "matches").alias("cut")
    )
    result = when(
        dedup_result.removed_words > 0, with_text(row, dedup_result.text, docs.columns)
    ).otherwise(row)
    for name in ("passages", "repeated_words", "removed_words"):
        result = result.withField(name, dedup_result[name])
    return deduplicated.select(result.alias("row")).select("row.*")


def _resolve_boundary_matches(matches: DataFrame) -> DataFrame:
    """Resolve duplicate windows across block boundaries. Each boundary window has at most one row per block."""
    non_boundary_key = when(isnull("seam"), struct(*DOCUMENT_KEY, "start"))
    window_spec = Window.partitionBy("seam", "alone").orderBy(*DOCUMENT_KEY, "start")
    has_previous = lag("start").over(window_spec).isNotNull()
    has_next = lead("start").over(window_spec).isNotNull()
    resolved_flags = {
        "repeated": col("repeated") | has_previous | has_next,
        "later": col("later") | has_previous,
    }
    return (
        matches.withColumn("alone", non_boundary_key)
        .withColumns(resolved_flags)
        .filter("repeated")
    )


@dataclass(frozen=True)
class _SparseSuffixArray:
    """Executor-side steps of the suffix array algorithm. Positions are word offsets."""

    min_words: int
    core_words: int

    @property
    def flank(self) -> int:
        """The number of words in a window outside its core."""
        return self.min_words - self.core_words

    def minimisers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's minimisers and how many words their windows cover ``before`` and ``after`` the core."""
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                words = WordBatch(batch["text"][chunk])
                num_windows = len(words.codes) - self.min_words + 1
                if num_windows < 1:
                    continue
                cores = _fold(
                    np.lib.stride_tricks.sliding_window_view(
                        words.hashes(), self.core_words
                    )
                )
                window_starts = np.flatnonzero(
                    words.owners[:num_windows] == words.owners[-num_windows:]
                )
                window_minimisers = _sliding_argmin(cores, self.flank + 1)[
                    window_starts
                ]
                core_starts, first_windows, window_counts = np.unique(
                    window_minimisers, return_index=True, return_counts=True
                )
                doc_indices = words.owners[core_starts]
                yield _with_document_key(
                    batch[chunk],
                    doc_indices,
                    core=cores[core_starts].view(np.int64),
                    position=(core_starts - words.bounds[doc_indices]).astype(np.int32),
                    before=(core_starts - window_starts[first_windows]).astype(
                        np.int32
                    ),
                    after=(
                        window_starts[first_windows + window_counts - 1]
                        + self.flank
                        - core_starts
                    ).astype(np.int32),
                )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the minimisers in ``kept`` with the hashes of their left and right context words, nearest first."""
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                words = WordBatch(batch["text"][chunk])
                candidates = batch["kept"][chunk]
                hashes = words.hashes().astype(np.uint32)
                candidate_table = pa.Table.from_struct_array(candidates.flatten())
                for sub_batch in candidate_table.append_column(
                    "owner", pc.list_parent_indices(candidates)
                ).to_batches(SUFFIXES_PER_BATCH):
                    core, position, before, after, doc_indices = (
                        column.to_numpy() for column in sub_batch.columns
                    )
                    core_starts = words.bounds[doc_indices] + position
                    left = _encode_hash_runs(hashes, core_starts - 1, before, -1)
                    right = _encode_hash_runs(
                        hashes, core_starts + self.core_words, after, 1
                    )
                    yield _with_document_key(
                        batch[chunk],
                        doc_indices,
                        core=core,
                        position=position,
                        left=left,
                        right=right,
                    )

    def matches(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the repeated word ranges in each sorted block, plus the boundary windows to resolve across blocks."""
        for block in filter(len, blocks):
            cores = block["core"].to_numpy()
            positions = block["position"].to_numpy()
            left = _SortedSuffixes(cores, block["left"], self.flank)
            right = _SortedSuffixes(cores, block["right"], self.flank)
            corpus_order = np.lexsort(
                (positions, block["digest"].to_numpy(), block["order"].to_numpy())
            )
            # Column c represents the window with c words to the right of the core.
            is_first, is_later, is_repeated = (
                np.zeros((len(block), self.flank + 1), bool) for _ in range(3)
            )
            for column in range(self.flank + 1):
                rows = corpus_order[
                    (right.lengths[corpus_order] >= column)
                    & (left.lengths[corpus_order] >= self.flank - column)
                ]
                class_ids = (
                    right.classes(column)[rows] * len(block)
                    + left.classes(self.flank - column)[rows]
                )
                _, first_indices, counts = np.unique(
                    class_ids, return_index=True, return_counts=True
                )
                is_first[rows[first_indices], column] = True
                is_later[rows, column] = ~is_first[rows, column]
                is_repeated[rows[first_indices], column] = counts > 1

            at_boundary = ((cores == cores[0]) | (cores == cores[-1]))[:, None]
            yield self._ranges(block, is_later, is_later=True)
            yield self._ranges(block, is_repeated & ~at_boundary, is_later=False)
            rows, columns = np.nonzero(is_first & at_boundary)
            context_hashes = [
                right.prefix_hashes()[rows, columns],
                left.prefix_hashes()[rows, self.flank - columns],
            ]
            boundary_hashes = _fold(
                np.column_stack([cores[rows].view(np.uint64), *context_hashes]),
                _HASH_MULTIPLIER + np.uint64(2),
            )
            yield self._windows(
                block,
                rows,
                columns,
                columns,
                is_repeated[rows, columns],
                False,
                boundary_hashes.view(np.int64),
            )

    def _ranges(
        self, block: pa.RecordBatch, mask: np.ndarray, is_later: bool
    ) -> pa.RecordBatch:
        """Return one match row per suffix and run of consecutive windows set in ``mask``."""
        rows, edges = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
        return self._windows(
            block, rows[::2], edges[::2], edges[1::2] - 1, True, is_later, None
        )

    def _windows(
        self,
        block: pa.RecordBatch,
        rows: np.ndarray,
        first_columns: np.ndarray,
        last_columns: np.ndarray,
        is_repeated: np.ndarray | bool,
        is_later: bool,
        boundary_hashes: np.ndarray | None,
    ) -> pa.RecordBatch:
        leftmost = block["position"].to_numpy()[rows] - self.flank
        return _with_document_key(
            block,
            rows,
            start=(leftmost + first_columns).astype(np.int32),
            end=(leftmost + last_columns + self.min_words).astype(np.int32),
            repeated=np.full(len(rows), is_repeated),
            later=np.full(len(rows), is_later),
            seam=(
                pa.nulls(len(rows), pa.int64())
                if boundary_hashes is None
                else boundary_hashes
            ),
        )


class _SortedSuffixes:
    """A block's suffixes sorted by core and one side's context, with their longest common prefix (LCP) array."""

    def __init__(self, cores: np.ndarray, contexts: pa.Array, width: int):
        data, offsets = flatten_bytes(contexts)
        self.lengths = np.diff(offsets) // 4
        present = np.arange(width) < self.lengths[:, None]
        self._words = np.zeros(present.shape, np.uint32)
        self._words[present] = data.view(np.uint32)

        sort_keys = pa.table({"core": cores, "run": contexts})
        self._order = pc.sort_indices(
            sort_keys, [("core", "ascending"), ("run", "ascending")]
        ).to_numpy()
        words = self._words[self._order]
        present = present[self._order]
        prefix_matches = np.logical_and.accumulate(
            (words[1:] == words[:-1]) & present[1:] & present[:-1], axis=1
        )
        self._agreed = np.where(
            is_run_start(cores[self._order]),
            -1,
            np.append(0, prefix_matches.sum(axis=1)),
        )

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class id per suffix, shared by those with the same core and first ``prefix_length`` context words."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = np.cumsum(self._agreed < prefix_length) - 1
        return class_ids

    def prefix_hashes(self) -> np.ndarray:
        """Return the hash of every prefix of each suffix's context, starting with the empty prefix."""
        hashes = np.ones((len(self._words), self._words.shape[1] + 1), np.uint64)
        for prefix_length, column in enumerate(self._words.T):
            hashes[:, prefix_length + 1] = (
                hashes[:, prefix_length] + column
            ) * _HASH_MULTIPLIER
        return hashes


def _with_document_key(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOCUMENT_KEY} | columns
    )


def _fold(hashes: np.ndarray, multiplier: np.uint64 = _HASH_MULTIPLIER) -> np.ndarray:
    """Combine each row of hashes into a single polynomial hash."""
    combined = np.zeros(len(hashes), np.uint64)
    for column in hashes.T:
        combined += column
        combined *= multiplier
    return combined


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _LOW_32_MASK).astype(np.int64)


def _encode_hash_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
) -> pa.Array:
    """Encode runs of 32-bit hashes as binary values, reading forwards or backwards according to ``step``."""
    offsets = np.append(0, np.cumsum(lengths))
    indices = np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(hashes[indices]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _deduplicate_texts(texts: pa.Array, matches: pa.Array) -> pa.Array:
    return pa.array(
        [
            _remove_duplicate_spans(text.as_py() or "", doc_matches.as_py() or [])
            for text, doc_matches in zip(texts, matches)
        ],
        _DEDUP_RESULT_ARROW_TYPE,
    )


def _remove_duplicate_spans(
    text: str, matches: list[dict]
) -> tuple[str, list[tuple[int, int]], int, int]:
    """Remove the spans flagged as later occurrences, along with their trailing whitespace."""
    word_regex = re.compile(WORD_PATTERN)
    word_starts = [*map(re.Match.start, word_regex.finditer(text)), len(text)]
    repeated_spans = _merge_spans(matches)
    removed_spans = _merge_spans([match for match in matches if match["later"]])
    boundaries = [
        0,
        *(word_starts[position] for span in removed_spans for position in span),
        len(text),
    ]
    return (
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        [
            (word_starts[start], word_regex.match(text, word_starts[end - 1]).end())
            for start, end in repeated_spans
        ],
        sum(end - start for start, end in repeated_spans),
        sum(end - start for start, end in removed_spans),
    )


def _merge_spans(matches: list[dict]) -> list[list[int]]:
    merged = []
    for start, end in sorted((match["start"], match["end"]) for match in matches):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
