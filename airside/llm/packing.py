"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are distributed evenly across tasks, shuffled with a seed, tokenized, and packed in groups of a few hundred
sequences. Within a group, each segment starts as its own partial solution with one non-empty window. The two most
imbalanced solutions are merged, pairing the fullest windows of one with the emptiest of the other, until one remains.
Its windows have nearly equal loads; if the largest exceeds the capacity, the window count is increased proportionally.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    substring,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airside.llm.documents import limit_arrow_batch_size, long_id, sanitize_text
from airside.llm.shipping import broadcast_with_code
from airside.llm.texts import iter_chunks
from airside.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder

GROUP_WINDOWS = 256
GROUP_DOCUMENTS = 2**16
TASK_BYTES = 32 * 2**20
MIN_TASK_BYTES = 2 * 2**20

_SEGMENT_TYPE = pa.struct(
    dict.fromkeys(
        ["doc_id", "doc_number", "start", "length", "doc_tokens", "offset"], pa.int64()
    )
)
_SEQUENCE_SCHEMA = pa.schema(
    {"ids": pa.binary(), "tokens": pa.int64(), "pieces": pa.list_(_SEGMENT_TYPE)}
)


class Segment(NamedTuple):
    """A contiguous span of one document's token ids."""

    document: int
    start: int
    length: int


class _Document(NamedTuple):
    doc_id: int | None
    number: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    max_padding: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Pack each row's token ids, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: a ``sequence_id``, the number of ``tokens``, the ``ids`` as little-endian uint32
    values, and segment metadata in ``pieces``. Sequences are padded to the capacity unless their length is a power
    of two. See ``fill_windows`` for how ``max_padding`` trades off document splits against padding.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are all packed, and are
    distinguished by their segments' ``doc_number``. Other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "The capacity must be positive, and max_padding from 0 to less than 1"
        )
    spark = docs.sparkSession
    texts = docs.select(long_id(), sanitize_text().alias("text"))
    limit_arrow_batch_size(spark)
    num_bytes = texts.agg(zeroifnull(F.sum(octet_length("text") + 1))).first()[0]
    num_tasks = max(
        1,
        math.ceil(num_bytes / TASK_BYTES),
        min(spark.sparkContext.defaultParallelism, num_bytes // MIN_TASK_BYTES),
    )
    # The order within a partition is deterministic, so a retried task produces the same sequences and ids.
    shuffled = texts.repartition(num_tasks).sortWithinPartitions(
        xxhash64(lit(seed), "doc_id", "text")
    )
    pack = partial(
        _pack_partition,
        broadcast_with_code(spark, encoder),
        end_id,
        capacity,
        pad_id,
        max_padding,
    )
    numbered = shuffled.withColumn("number", monotonically_increasing_id())
    sequences = numbered.mapInArrow(pack, from_arrow_schema(_SEQUENCE_SCHEMA))
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its token ``ids`` and their CRC-32."""
    byte_offset, byte_length = (
        col(name).cast("int") * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
    )
    segments = sequences.select("sequence_id", "ids", inline("pieces"))
    sliced = segments.withColumn(
        "ids", substring("ids", byte_offset + 1, byte_length)
    ).withColumn("ids_crc32", crc32("ids"))
    doc_columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return sliced.select(*doc_columns, "sequence_id", "offset", "doc_number", "ids")


def fill_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Segment]]:
    """Split documents of the given lengths into segments and pack them into windows of at most ``capacity`` tokens.

    Long documents fill whole windows first. Remainders stay unsplit if the extra windows needed are at most a
    ``max_padding`` fraction of the minimum count, or one window. Otherwise the maximum segment length is halved.
    """
    full_segments, remainders = [], []
    for doc_index, length in enumerate(lengths):
        for segment in _split_segment(Segment(doc_index, 0, length), capacity):
            (full_segments if segment.length == capacity else remainders).append(
                segment
            )
    min_windows = math.ceil(sum(segment.length for segment in remainders) / capacity)
    max_extra_windows, max_length = (
        max(1, int(max_padding * (min_windows + len(full_segments)))),
        capacity,
    )
    while remainders:
        segments = [
            segment
            for remainder in remainders
            for segment in _split_segment(remainder, max_length)
        ]
        num_windows = min_windows
        while num_windows <= min_windows + max_extra_windows:
            loads, windows = zip(*difference(segments, num_windows))
            if loads[0] <= capacity:
                return [[segment] for segment in full_segments] + [
                    sorted(window) for window in windows
                ]
            num_windows = math.ceil(num_windows * loads[0] / capacity)
        max_length = math.ceil(max_length / 2)
    return [[segment] for segment in full_segments]


def difference(
    segments: Sequence[Segment], num_windows: int
) -> list[tuple[int, list[Segment]]]:
    """Balance one or more segments across windows. Return (load, segments) per non-empty window, fullest first."""
    heap = [
        (-segment.length, index, [(segment.length, [segment])])
        for index, segment in enumerate(segments)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        # Empty windows are implicit and pair with the other side's fullest, so only the least-loaded ones are merged.
        num_pairs = max(0, len(first) + len(second) - num_windows)
        merged = first[: len(first) - num_pairs] + second[: len(second) - num_pairs]
        for (load, members), (other_load, other_members) in zip(
            first[len(first) - num_pairs :], reversed(second)
        ):
            members += other_members
            merged.append((load + other_load, members))
        merged.sort(key=itemgetter(0), reverse=True)
        imbalance = merged[0][0] - (merged[-1][0] if len(merged) == num_windows else 0)
        heapq.heappush(heap, (-imbalance, index, merged))
    return heap[0][2]


def _split_segment(segment: Segment, max_length: int) -> list[Segment]:
    end = segment.start + segment.length
    return [
        Segment(segment.document, start, min(max_length, end - start))
        for start in range(segment.start, end, max_length)
    ]


def _pack_partition(
    encoder: Broadcast,
    end_id: int,
    capacity: int,
    pad_id: int,
    max_padding: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in _group_documents(
        _tokenize_batches(batches, encoder.value, end_id), GROUP_WINDOWS * capacity
    ):
        windows = fill_windows(
            [len(document.ids) for document in group], capacity, max_padding
        )
        yield pa.RecordBatch.from_pylist(
            [
                _build_sequence(group, segments, capacity, pad_id)
                for segments in windows
            ],
            _SEQUENCE_SCHEMA,
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[_Document]:
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            token_ids = (
                np.concatenate([ids, end_token])
                for ids in encoder.encode(batch["text"][chunk])
            )
            yield from map(
                _Document,
                batch["doc_id"][chunk].to_pylist(),
                batch["number"][chunk].to_pylist(),
                token_ids,
            )


def _group_documents(
    documents: Iterator[_Document], max_tokens: int
) -> Iterator[list[_Document]]:
    group, num_tokens = [], 0
    for document in documents:
        if group and (
            num_tokens + len(document.ids) > max_tokens or len(group) == GROUP_DOCUMENTS
        ):
            yield group
            group, num_tokens = [], 0
        group.append(document)
        num_tokens += len(document.ids)
    if group:
        yield group


def _build_sequence(
    group: list[_Document], segments: list[Segment], capacity: int, pad_id: int
) -> dict:
    *offsets, num_tokens = accumulate(
        (segment.length for segment in segments), initial=0
    )
    ids = np.full(
        num_tokens if num_tokens.bit_count() == 1 else capacity, pad_id, TOKEN_ID_DTYPE
    )
    metadata = []
    for (doc_index, start, length), offset in zip(segments, offsets):
        document = group[doc_index]
        ids[offset : offset + length] = document.ids[start : start + length]
        metadata.append(
            (document.doc_id, document.number, start, length, len(document.ids), offset)
        )
    return {"ids": ids.tobytes(), "tokens": num_tokens, "pieces": metadata}
