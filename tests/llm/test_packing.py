import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from airside.llm.jobs import TOKENIZER_FILE, pack_sequences
from airside.llm.packing import Segment, difference, fill_windows, pack_documents
from airside.llm.tokenizing import TextEncoder, WordEncoder
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import collect_rows

FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85  ́'sΣİ1.𠮷",
    "'ll",
    "<|endoftext|>",
    "<|Endoftext|>",
    "Word",
    *"^,J\u030c=\u0338",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return WordEncoder(tokenizer_path)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_word_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(plain_ids, texts)
    )


@pytest.mark.parametrize(
    ("count", "loads"),
    [(2, [16, 14]), (3, [11, 11, 8]), (1, [30]), (7, [8, 7, 6, 5, 4])],
)
def test_differencing_matches_known_partitions(count, loads):
    segments = [Segment(length, 0, length) for length in (4, 5, 6, 7, 8)]
    assert [load for load, _ in difference(segments, count)] == loads


def test_window_count_increases_when_differencing_exceeds_capacity():
    assert len(fill_windows([4, 5, 6, 7, 8], 16, 0.01)) == 2
    assert len(fill_windows([4, 5, 6, 7, 8], 15, 0.01)) == 3


@pytest.mark.parametrize(
    "lengths",
    [
        [2100] * 500,
        [1] * 9000,
        [4096, 8192],
        [4095, 4097] * 99,
        random.Random(0).choices(range(1, 9000), k=300),
    ],
    ids=["over half", "tiny", "whole", "off by one", "mixed"],
)
def test_padding_is_bounded_for_edge_case_lengths(lengths):
    loads = [
        sum(segment.length for segment in window)
        for window in fill_windows(lengths, 4096, 0.01)
    ]
    assert sum(loads) == sum(lengths) and max(loads) <= 4096
    assert len(loads) <= 1.01 * sum(lengths) / 4096 + 2


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer_path, plain_ids):
    rows = [(n, generate_text(n, n)) for n in range(100)] + make_edge_case_rows()
    encoder = TextEncoder(tokenizer_path)
    sequences = collect_rows(
        pack_documents(
            documents(spark, rows, clashing=True), encoder, 2, capacity=128, pad_id=9
        )
    )
    assert len({row[0] for row in sequences}) == len(sequences)

    segments_by_doc = defaultdict(dict)
    for _, packed, num_tokens, segments in sequences:
        ids = np.frombuffer(packed, "<u4").tolist()
        offset = 0
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [9] * (128 - num_tokens)
        )
        for segment in segments:
            assert segment["offset"] == offset
            segments_by_doc[segment["doc_id"], segment["doc_number"]][
                segment["start"]
            ] = ids[offset : offset + segment["length"]]
            offset += segment["length"]
        assert offset == num_tokens <= 128
    rebuilt = [
        (doc_id, [n for start in sorted(parts) for n in parts[start]])
        for (doc_id, _), parts in segments_by_doc.items()
    ]
    assert sorted(rebuilt, key=str) == sorted(
        ((row[0], [*plain_ids(row[1]), 2]) for row in rows), key=str
    )
    assert pack_documents(documents(spark, []), encoder, 2).isEmpty()


def test_job_packs_each_token_once_with_bounded_padding(spark, medium_dir, plain_ids):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    token_ids = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 2], "<u4") for row in docs
    }
    segments = sorted(collect_rows(pack_sequences(spark, medium_dir)))
    packed_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in segments:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            token_ids[doc_id][start : start + length].tobytes()
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert sum(packed_counts.values()) > 0.98 * 4096 * len(
        {segment[5] for segment in segments}
    )
