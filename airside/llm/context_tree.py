"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), built from corpus-wide counts.

Each byte is decomposed into eight binary decisions. Each decision is identified by its bit prefix within the byte and
has a context tree over the preceding bytes. A node holds the Krichevsky-Trofimov estimate Pe of its observed bits and
the weighted probability Pw = (Pe + the product of its children's Pw) / 2, or Pe at maximum depth. The next bit is
predicted by mixing each node's own estimate, weighted by Pe / 2Pw, with its child's prediction.

An *n-gram* is a byte and its context packed into one integer key. The nearest context byte is the most significant and
the predicted byte the least, so sorting by key gives tree order. Branches (subtrees rooted at depth 2) are computed in
separate tasks. Only the top levels above them, at most 257 * 255 nodes, are broadcast.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from airside.llm.shipping import broadcast_with_code
from airside.llm.texts import flatten_bytes, is_run_start
from airside.operators.joins import get_shuffle_partitions

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
BOUNDARY = 0xFF
BRANCH_DEPTH = 2
# A branch has at most 256 ** (depth - 1) n-grams, regardless of corpus size.
MAX_DEPTH = 4

_LOG_GAMMA_OF_HALVES = np.array([math.lgamma(n / 2) for n in range(1, 513)])
_LOG_HALF = math.log(0.5)


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key of every byte and end-of-text marker, and the offsets that delimit the texts."""
    data, offsets = flatten_bytes(texts)
    stream = np.insert(data, offsets[1:], BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    key_bytes = np.zeros((len(stream), 8), np.uint8)
    key_bytes[:, 0] = context = stream
    for lag in range(depth):
        context = np.roll(context, 1)
        context[offsets[:-1]] = BOUNDARY
        key_bytes[:, depth - lag] = context
    return key_bytes.view("<i8").ravel(), offsets


def compute_ngram_log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``log10p``, the log10 probability of each n-gram's byte given its context.

    Expects one row per distinct n-gram ``key``, with its training count in ``trained``. N-grams unseen in training
    back off to the part of their context that was seen. Other columns pass through.
    """
    shift = 8 * (depth + 1 - BRANCH_DEPTH)
    partitioned_df = ngrams.repartitionByRange(
        get_shuffle_partitions(ngrams), shiftright("key", shift)
    )
    sorted_df = partitioned_df.sortWithinPartitions("key")

    def map_branches(
        func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        return sorted_df.mapInArrow(
            lambda batches: map(func, _rebatch_by_branch(batches, shift)), schema
        )

    roots_df = map_branches(
        partial(_summarise_branch_roots, depth),
        "node long, zeros long, ones long, log_weighted double",
    )
    # Decimal sums are independent of row order, which keeps the model deterministic.
    log_children = (
        F.sum(col("log_weighted").cast("decimal(38, 12)"))
        .cast("double")
        .alias("log_children")
    )
    nodes_df = roots_df.groupBy("node").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), log_children
    )
    predict = partial(
        _predict,
        broadcast_with_code(ngrams.sparkSession, _build_top_levels(nodes_df.toArrow())),
        depth,
    )
    return map_branches(predict, f"{ngrams.schema.toDDL()}, log10p double")


class _Level:
    """Tree nodes at one depth, built from their bit counts and, for internal nodes, their children's log Pw."""

    def __init__(self, counts: np.ndarray, log_children: np.ndarray | None):
        log_estimate = _log_kt_estimate(counts)
        self.counts = counts
        self.log_weighted = log_estimate
        self._own_weight = np.ones(len(counts))
        if log_children is not None:
            self.log_weighted = np.logaddexp(log_estimate, log_children) + _LOG_HALF
            self._own_weight = 0.5 + 0.5 * np.tanh((log_estimate - log_children) / 2)

    def parents(self, starts: np.ndarray) -> "_Level":
        """Build the parent level by aggregating the runs of sibling nodes that begin at ``starts``."""
        return _Level(
            np.add.reduceat(self.counts, starts),
            np.add.reduceat(self.log_weighted, starts),
        )

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_probability: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's estimate with the child's prediction."""
        estimate = (self.counts[nodes, bits] + 0.5) / (
            self.counts.sum(axis=1)[nodes] + 1
        )
        return child_probability + self._own_weight[nodes] * (
            estimate - child_probability
        )


class _BitDecisions:
    """Each n-gram's ``bit``, ``decision`` and node path at one bit position, for a batch of complete branches."""

    def __init__(
        self, keys: np.ndarray, train_counts: np.ndarray, depth: int, bit_position: int
    ):
        symbols = keys & 0xFF
        self.bit = symbols >> (7 - bit_position) & 1
        self.decision = (symbols | 0x100) >> (8 - bit_position)
        node_keys, nodes = np.unique(
            self.decision << (8 * depth) | keys >> 8, return_inverse=True
        )
        counts = np.zeros((len(node_keys), 2), np.int64)
        np.add.at(counts, (nodes, self.bit), train_counts)

        self.top = _Level(counts, None)
        self.path = [(self.top, nodes)]
        for _ in range(depth - BRANCH_DEPTH):
            is_first_child = is_run_start(node_keys >> 8)
            node_keys = node_keys[is_first_child] >> 8
            nodes = (np.cumsum(is_first_child) - 1)[nodes]
            self.top = self.top.parents(np.flatnonzero(is_first_child))
            self.path.append((self.top, nodes))
        self.trunk_nodes = node_keys >> 8


def _rebatch_by_branch(
    batches: Iterator[pa.RecordBatch], shift: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no branch is split across batches."""
    buffer = []
    for batch in batches:
        branch_ids = batch["key"].to_numpy() >> shift
        last_branch_start = np.searchsorted(branch_ids, branch_ids[-1])
        if last_branch_start:
            yield pa.concat_batches([*buffer, batch[:last_branch_start]])
            buffer = []
        buffer.append(batch[last_branch_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_bit_decisions(
    depth: int, branches: pa.RecordBatch
) -> Iterator[_BitDecisions]:
    keys = branches["key"].to_numpy()
    train_counts = branches["trained"].to_numpy()
    return (
        _BitDecisions(keys, train_counts, depth, bit_position)
        for bit_position in range(8)
    )


def _summarise_branch_roots(depth: int, branches: pa.RecordBatch) -> pa.RecordBatch:
    """Return each branch root's bit counts and log Pw, keyed by parent ``node`` (decision * 256 + nearest byte)."""
    root_stats = [
        (bit.trunk_nodes, *bit.top.counts.T, bit.top.log_weighted)
        for bit in _iter_bit_decisions(depth, branches)
    ]
    return pa.record_batch(
        list(map(np.concatenate, zip(*root_stats))),
        names=["node", "zeros", "ones", "log_weighted"],
    )


def _build_top_levels(nodes: pa.Table) -> tuple[_Level, _Level]:
    counts = np.zeros((2**16, 2), np.int64)
    log_children = np.zeros(2**16)
    node_ids = nodes["node"].to_numpy()
    counts[node_ids] = np.column_stack(
        [nodes["zeros"].to_numpy(), nodes["ones"].to_numpy()]
    )
    log_children[node_ids] = nodes["log_children"].to_numpy()
    first_level = _Level(counts, log_children)
    return first_level, first_level.parents(np.arange(0, 2**16, 256))


def _predict(trunk: Broadcast, depth: int, branches: pa.RecordBatch) -> pa.RecordBatch:
    (first_level, root), nearest_byte = trunk.value, branches["key"].to_numpy() >> (
        8 * depth
    )
    log10p = np.zeros(len(branches))
    for decisions in _iter_bit_decisions(depth, branches):
        probability = 0.5
        top_path = [
            (first_level, decisions.decision << 8 | nearest_byte),
            (root, decisions.decision),
        ]
        for level, nodes in decisions.path + top_path:
            probability = level.mix(nodes, decisions.bit, probability)
        log10p += np.log10(probability)
    return branches.append_column("log10p", pa.array(log10p))


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability for each row's counts of zeros and ones."""
    return (
        _log_gamma(2 * counts + 1).sum(axis=1)
        - _log_gamma(2 * counts.sum(axis=1) + 2)
        - math.log(math.pi)
    )


def _log_gamma(n: np.ndarray) -> np.ndarray:
    """Return log Gamma(n / 2), using a lookup table for small ``n`` and Stirling's series otherwise."""
    values = _LOG_GAMMA_OF_HALVES.take(n - 1, mode="clip")
    is_large = n > len(_LOG_GAMMA_OF_HALVES)
    x = n[is_large] / 2
    values[is_large] = (
        (x - 0.5) * np.log(x)
        - x
        + 0.5 * math.log(2 * math.pi)
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return values
