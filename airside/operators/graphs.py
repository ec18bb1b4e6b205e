"""Graph algorithms implemented as iterative joins and aggregations over a ``src``/``dst`` edge list."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    getbit,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from airside.operators.joins import join_null_safe, lookup, union_all
from airside.operators.ordered import number_rows
from airside.scratch import IterationStager, stage

PAGE_RANK_CHECK_INTERVAL = 7
PAGE_RANK_MOMENTUM = 1.25
WORD_BITS = 64


def iterate_until_converged(
    state: DataFrame, update_state: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``update_state`` repeatedly until no row is flagged as ``changed``."""
    stager = IterationStager()
    state = stager(state)
    while not state.filter("changed").isEmpty():
        state = stager(update_state(state))
    return state.drop("changed")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over edges with a ``weight``, within a relative ``tolerance``.

    Dangling nodes distribute their score uniformly. That only rescales the solution of
    ``rank = 1 + damping * inflow``, so this system is solved and normalised once. A residual of at most r on
    every node bounds each rank's relative error by r, so the stopping criterion guarantees the tolerance. Momentum
    nearly halves the iterations on bidirectional route networks; it is disabled as soon as it stops helping.
    """
    transitions = stage(_build_transition_edges(stage(edges), damping))
    num_nodes, total_weight = transitions.agg(count_if("own"), F.sum("weight")).first()
    initial_rank = 1 + F.sum("weight") * (
        num_nodes * damping / (1 - damping) / (total_weight or 1)
    )
    ranks = transitions.groupBy(col("dst").alias("src")).agg(
        initial_rank.alias("rank"), initial_rank.alias("last_rank")
    )
    node = col("dst").alias("src")
    aggregates = _rank_update_aggregates(PAGE_RANK_MOMENTUM)
    residual = float("inf")
    total_rank = None
    stager = IterationStager()
    while residual > tolerance / (2 + tolerance):
        for _ in range(PAGE_RANK_CHECK_INTERVAL):
            ranks = (
                join_null_safe(ranks, transitions, "src", "inner")
                .groupBy(node)
                .agg(*aggregates)
            )
        ranks, previous_residual = stager(ranks), residual
        residual, total_rank = ranks.agg(
            zeroifnull(F.max("residual")), F.sum("last_rank")
        ).first()
        if residual > previous_residual * damping**PAGE_RANK_CHECK_INTERVAL:
            aggregates = _rank_update_aggregates(momentum=1.0)
    return ranks.select(
        col("src").alias("node"), (col("last_rank") / (total_rank or 1)).alias("score")
    )


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Add each edge's damped transition probability, and an ``own`` self-loop per node to carry its previous ranks."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup(edges, out_weights, "src").withColumn(
        "share", damping * col("weight") / col("outgoing")
    )
    nodes = edges.select(explode(array("src", "dst")).alias("src")).distinct()
    self_loops = nodes.withColumns(
        {"dst": col("src"), "weight": lit(0), "share": lit(0.0), "own": lit(True)}
    )
    return union_all([transitions.drop("outgoing"), self_loops])


def _rank_update_aggregates(momentum: float) -> list[Column]:
    """Build the aggregates over a node's incoming edges: its next rank, current rank and current residual."""
    target = 1 + F.sum(col("share") * col("rank"))
    current, previous = (
        F.sum(when(col("own"), col(name))) for name in ("rank", "last_rank")
    )
    return [
        (momentum * target + (1 - momentum) * previous).alias("rank"),
        current.alias("last_rank"),
        F.abs(target - current).alias("residual"),
    ]


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from ``src`` to ``dst`` for all reachable pairs of distinct nodes.

    Uses multi-source BFS, packing 64 sources per row into a one-word bitmask (Then et al., "The More the Merrier",
    2014). Iterations therefore shuffle one row per 64 pairs, and the bitmasks are exploded into pairs only once.
    """
    unique_edges = stage(edges.select("src", "dst").distinct())
    numbered_sources = number_rows(
        unique_edges.select("src").distinct(), ["src"], "number"
    )
    bit_index = (col("number") % WORD_BITS).cast("int").alias("bit")
    sources = numbered_sources.select(
        "src", floor(col("number") / WORD_BITS).alias("word"), bit_index
    )
    bitmask = expr("shiftleft(1L, bit)")
    empty_levels = array().cast("array<struct<hops: int, bits: bigint>>")
    initial = {
        "seen": bitmask,
        "fresh": bitmask,
        "levels": empty_levels,
        "hops": lit(0),
        "changed": lit(True),
    }
    final_state = iterate_until_converged(
        sources.withColumns(initial).drop("bit"),
        lambda state: _expand_frontier(state, unique_edges),
    )
    return (
        final_state.select(col("src").alias("dst"), "word", inline("levels"))
        .withColumn("bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter(getbit("bits", "bit") == 1)
        .join(sources, ["word", "bit"], "left")
        .select("src", "dst", "hops")
    )


def _expand_frontier(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each node's ``fresh`` sources to its neighbours. ``levels`` grows only when a new bit is set."""
    frontier = state.filter("changed").select("src", "word", "fresh", "hops")
    propagated = lookup(frontier, edges, "src").select(
        col("dst").alias("src"), "word", "fresh", "hops"
    )
    seen, incoming = (zeroifnull(bit_or(name)) for name in ("seen", "fresh"))
    merged = (
        union_all([state.drop("fresh", "changed"), propagated])
        .groupBy("src", "word")
        .agg(
            seen.bitwiseOR(incoming).alias("seen"),
            incoming.bitwiseAND(bitwise_not(seen)).alias("fresh"),
            ifnull(first("levels", ignorenulls=True), array()).alias("levels"),
            (F.max("hops") + 1).alias("hops"),
        )
    )
    changed = col("fresh") != 0
    new_levels = array_append("levels", struct("hops", col("fresh").alias("bits")))
    return merged.withColumns(
        {
            "levels": when(changed, new_levels).otherwise(col("levels")),
            "changed": changed,
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the minimum node of its component, the ``root``. Roots get no row of their own.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The iteration count is logarithmic in chain length, the edge count never grows, and no adjacency
    lists are collected.
    """
    stager = IterationStager()
    edges = stager(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = stager(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("src") != col("dst"))
    return non_loops.select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbours."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst")).toDF("dst", "least")
    return (
        lookup(edges, min_neighbours, "dst", "left")
        .select("src", coalesce("least", "dst").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst").alias("least"))
    new_src = when(col("dst") == col("least"), col("src")).otherwise(col("dst"))
    return (
        lookup(edges, min_neighbours, "src")
        .select(new_src, "least")
        .toDF("src", "dst")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("dst", "src")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter((col("points") == 1) & (col("degree") > 1)).isEmpty()
