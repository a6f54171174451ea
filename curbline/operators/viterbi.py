"""Viterbi decoding: find the minimum-cost state sequence for traces of any length.

A long trace is split into blocks. Each block is summarized by its minimum cost from every start
state to every end state, so the summaries form a much shorter trace. Solving that trace recursively
fixes the boundary states, and the blocks are then decoded independently. The result is exact.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline import tuning
from curbline.functions.runs import mark_run_starts, enumerate_runs, counts_to_offsets
from curbline.operators.joins import lookup_join
from curbline.scratch import checkpoint

_CHOSEN_MOVES_SCHEMA = (
    "trace_id long, position long, before long, state long, cost double"
)
_BLOCK_KEY = ["trace_id", "block"]
_MOVES_PER_POSITION = 10
_ROWS_PER_BATCH = 50_000


class Moves(NamedTuple):
    """State transitions from `before` to `state`. `row` is the index of each move's input row."""

    row: np.ndarray
    before: np.ndarray
    state: np.ndarray
    cost: np.ndarray

    def take(self, selection: np.ndarray) -> "Moves":
        return Moves(*(field[selection] for field in self))


def listed_moves(rows: pa.RecordBatch) -> Moves:
    """Convert a record batch with one move per row to `Moves`."""
    return Moves(
        np.arange(len(rows)), *(rows[name].to_numpy() for name in Moves._fields[1:])
    )


def get_block_length(spark: SparkSession) -> int:
    """Return the number of positions per block. Blocks start at multiples of this length."""
    return max(2, tuning.task_rows(spark) // _MOVES_PER_POSITION)


def find_min_cost_moves(
    rows: DataFrame,
    longest: int,
    extract_moves: Callable[[pa.RecordBatch], Moves] = listed_moves,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select one move per position to form the minimum-cost connected path through each trace.

    A move at a `position` of a `trace_id` is a transition from the bigint state `before` to `state`
    with a `cost`. Positions are zero-based, and `longest` is an upper bound on trace length. In the
    result, `cost` is the total for the whole trace.

    A row may encode multiple moves, which `extract_moves` expands in row order after the shuffle.
    It receives complete blocks sorted by position. The columns in `keep` are passed through from
    each selected move's input row.
    """
    block_length = get_block_length(rows.sparkSession)
    block = F.expr(f"position div {block_length}")
    if longest <= block_length:
        return _map_blocks(
            rows.withColumn("block", block), extract_moves, _decode_blocks, keep
        )

    blocks = checkpoint(rows.withColumn("block", block)).frame
    long_traces = (
        blocks.where(F.col("position") == block_length).select("trace_id").distinct()
    )
    summaries = _map_blocks(
        lookup_join(blocks, long_traces, ["trace_id"]), extract_moves, _summarize_blocks
    )
    boundary_states = checkpoint(
        find_min_cost_moves(summaries, math.ceil(longest / block_length)).toDF(
            *_BLOCK_KEY, "first_state", "last_state", "total"
        )
    )

    def extract_constrained_moves(batch: pa.RecordBatch) -> Moves:
        moves = extract_moves(batch)
        for name in ("before", "state"):
            fixed_states = batch[f"fixed_{name}"].take(moves.row)
            is_unconstrained = fixed_states.is_null().to_numpy(zero_copy_only=False)
            moves = moves.take(
                is_unconstrained
                | (getattr(moves, name) == fixed_states.fill_null(0).to_numpy())
            )
        return moves

    # A trailing partial block needs no end constraint: decoding picks its minimum-cost end state.
    constrained_blocks = lookup_join(
        blocks, boundary_states, _BLOCK_KEY, "left"
    ).selectExpr(
        *blocks.columns,
        f"if(position % {block_length} = 0, first_state, NULL) AS fixed_before",
        f"if(position % {block_length} = {block_length - 1}, last_state, NULL) AS fixed_state",
    )
    decoded = _map_blocks(
        constrained_blocks, extract_constrained_moves, _decode_blocks, keep
    )
    return lookup_join(
        decoded.withColumn("block", block), boundary_states, _BLOCK_KEY, "left"
    ).select(
        "trace_id",
        "position",
        "before",
        "state",
        F.coalesce("total", "cost").alias("cost"),
        *keep,
    )


def _map_blocks(
    rows: DataFrame,
    extract_moves: Callable,
    block_fn: Callable,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Partition and sort rows by block, then apply `block_fn` to batches of complete blocks.

    `block_fn` returns the name of the column to use as the output position, and the output moves.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_block(batches):
            moves = extract_moves(batch)
            position = batch["position"].to_numpy()
            is_start = _is_block_start(batch)
            block = np.cumsum(is_start)[moves.row] - 1
            depth = position[moves.row] - position[is_start][block]
            position_col, result = block_fn(moves, block, depth)
            trace_ids, output_positions, *passthrough = (
                batch[name].take(result.row)
                for name in ("trace_id", position_col, *keep)
            )
            yield pa.record_batch(
                [trace_ids, output_positions, *result[1:], *passthrough], schema.names
            )

    schema = StructType(
        [
            *StructType.fromDDL(_CHOSEN_MOVES_SCHEMA),
            *(rows.schema[name] for name in keep),
        ]
    )
    sorted_rows = rows.repartition(*_BLOCK_KEY).sortWithinPartitions(
        *_BLOCK_KEY, "position"
    )
    return sorted_rows.mapInArrow(process_partition, schema)


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = int(np.flatnonzero(_is_block_start(batch))[-1])
        if last_start and sum(map(len, buffer)) + last_start >= _ROWS_PER_BATCH:
            yield pa.concat_batches([*buffer, batch.slice(0, last_start)])
            buffer, batch = [], batch.slice(last_start)
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _is_block_start(batch: pa.RecordBatch) -> np.ndarray:
    return mark_run_starts(*(batch[name].to_numpy() for name in _BLOCK_KEY))


class _Trellis(NamedTuple):
    """Viterbi trellis with one node per lane (independent subproblem), depth and state.

    `total` is each node's minimum cumulative cost, and `move` is the move that achieves it.
    `earlier` is the backpointer to the previous node, negative at the start of a lane. `ends` lists
    the reachable nodes at the final depth of each lane.
    """

    total: np.ndarray
    move: np.ndarray
    earlier: np.ndarray
    ends: np.ndarray


def _build_trellis(moves: Moves, lane: np.ndarray, depth: np.ndarray) -> _Trellis:
    """Run the forward pass, vectorized across lanes, with one min-plus step per depth."""
    states, state_codes = np.unique(
        np.append(moves.before, moves.state), return_inverse=True
    )
    from_state, to_state = np.split(state_codes, 2)
    depth_stride = (lane.max() + 1) * len(states)
    base_offset = depth * depth_stride + lane * len(states)
    order = np.lexsort((from_state, base_offset + to_state))
    target = (base_offset + to_state)[order]
    source = (base_offset - depth_stride + from_state)[order]
    cost = moves.cost[order]
    is_node_start = mark_run_starts(target)
    nodes = target[is_node_start]
    node_offsets = np.append(np.flatnonzero(is_node_start), len(order))

    unreachable_idx, start_idx = -2, -1
    source_idx = np.searchsorted(nodes, source)
    predecessors = np.select(
        [source < 0, nodes[source_idx] == source],
        [start_idx, source_idx],
        unreachable_idx,
    )
    total = np.append(np.full(len(nodes) + 1, np.inf), 0)
    for low, high in pairwise(
        counts_to_offsets(np.bincount(nodes // depth_stride)).tolist()
    ):
        move_slice = slice(node_offsets[low], node_offsets[high])
        candidate_costs = total[predecessors[move_slice]] + cost[move_slice]
        total[low:high] = np.minimum.reduceat(
            candidate_costs, node_offsets[low:high] - move_slice.start
        )

    min_cost_idx = np.flatnonzero(
        total[predecessors] + cost == total[np.cumsum(is_node_start) - 1]
    )
    best_idx = min_cost_idx[mark_run_starts(target[min_cost_idx])]
    move_idx = order[best_idx]
    total = total[:unreachable_idx]
    last_depth = np.zeros(lane.max() + 1, np.int64)
    np.maximum.at(last_depth, lane, depth)
    end_nodes = np.flatnonzero(
        (depth[move_idx] == last_depth[lane[move_idx]]) & (total < np.inf)
    )
    return _Trellis(total, move_idx, predecessors[best_idx], end_nodes)


def _summarize_blocks(
    moves: Moves, block: np.ndarray, depth: np.ndarray
) -> tuple[str, Moves]:
    """Reduce each block to minimum-cost start-to-end moves, using one lane per start state."""
    lane_block, start_state = np.unique(
        [block[depth == 0], moves.before[depth == 0]], axis=1
    )
    block_sizes = np.bincount(block)
    lane, lane_offset = enumerate_runs(block_sizes[lane_block])
    move_idx = counts_to_offsets(block_sizes)[lane_block[lane]] + lane_offset
    is_allowed = (depth[move_idx] > 0) | (moves.before[move_idx] == start_state[lane])
    moves = moves.take(move_idx[is_allowed])
    lane = lane[is_allowed]

    trellis = _build_trellis(moves, lane, depth[move_idx[is_allowed]])
    last_move_idx = trellis.move[trellis.ends]
    summaries = moves.take(last_move_idx)._replace(
        before=start_state[lane[last_move_idx]], cost=trellis.total[trellis.ends]
    )
    return "block", summaries


def _decode_blocks(
    moves: Moves, block: np.ndarray, depth: np.ndarray
) -> tuple[str, Moves]:
    trellis = _build_trellis(moves, block, depth)
    end_nodes = trellis.ends[
        np.lexsort((trellis.total[trellis.ends], block[trellis.move[trellis.ends]]))
    ]
    path_nodes = [end_nodes[mark_run_starts(block[trellis.move[end_nodes]])]]
    while len(predecessors := trellis.earlier[path_nodes[-1]]):
        path_nodes.append(predecessors[predecessors >= 0])
    move_idx = trellis.move[np.concatenate(path_nodes)]
    return "position", moves.take(move_idx)._replace(
        cost=trellis.total[path_nodes[0]][block[move_idx]]
    )
