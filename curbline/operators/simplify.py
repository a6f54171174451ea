"""Douglas-Peucker simplification of traces of any length.

A span is the inclusive range between two retained points. Spans too large for one task are
repeatedly split at their farthest point using Spark aggregations, then simplified per partition.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline import tuning
from curbline.operators.joins import lookup_join
from curbline.scratch import Measured, checkpoint, spill

# Points within this tolerance of the maximum distance are tied; the earliest is selected.
TIE_M = 1e-6

_SPAN_KEY = ["trace_id", "span"]
_POINT_COLUMNS = [*_SPAN_KEY, "position", "sk_f_lect", "x", "y"]


def simplify(traces: Measured, tolerance_m: float) -> DataFrame:
    """Simplify the output of `split_into_traces`.

    Return the `trace_id`, `position` and `sk_f_lect` of each retained point.
    """
    max_points = max(2, tuning.task_rows(traces.frame.sparkSession))
    points = traces.frame.withColumn("span", F.lit(0).cast("long")).select(
        *_POINT_COLUMNS
    )
    short_spans = []
    while (
        traces.totals["longest"] > max_points
        and (long_spans := _find_oversized_spans(points, max_points)).rows
    ):
        short_spans.append(lookup_join(points, long_spans, _SPAN_KEY, "left_anti"))
        points = spill(
            _split_spans(lookup_join(points, long_spans, _SPAN_KEY), tolerance_m)
        ).frame
    sorted_points = (
        reduce(DataFrame.unionByName, short_spans, points)
        .repartition(*_SPAN_KEY)
        .sortWithinPartitions(*_SPAN_KEY, "position")
    )
    return sorted_points.mapInArrow(
        partial(_simplify_partition, tolerance_m),
        "trace_id long, position long, sk_f_lect long",
    )


def _find_oversized_spans(points: DataFrame, max_points: int) -> Measured:
    point = F.struct("position", "x", "y")
    spans = points.groupBy(*_SPAN_KEY).agg(
        F.count("*").alias("points"), F.min(point).alias("a"), F.max(point).alias("b")
    )
    return checkpoint(spans.where(F.col("points") > max_points).drop("points"))


def _split_spans(points: DataFrame, tolerance_m: float) -> DataFrame:
    """Split each span at its farthest point; if within tolerance, keep only endpoints `a`, `b`."""
    dx = "(b.x - a.x)"
    dy = "(b.y - a.y)"
    px = "(x - a.x)"
    py = "(y - a.y)"
    fraction = f"least(greatest(try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy}), 0D), 1D)"
    with_distances = points.selectExpr(
        "*",
        f"hypot({px} - {fraction} * {dx}, {py} - {fraction} * {dy}) AS away",
        "position > a.position AND position < b.position AS inner",
    )
    interior_points = with_distances.where("inner")
    max_distances = interior_points.groupBy(*_SPAN_KEY).agg(
        F.max("away").alias("greatest")
    )
    split_points = (
        lookup_join(interior_points, max_distances, _SPAN_KEY)
        .where(F.col("away") >= F.col("greatest") - TIE_M)
        .groupBy(*_SPAN_KEY)
        .agg(
            F.when(F.min_by("away", "position") > tolerance_m, F.min("position")).alias(
                "cut"
            )
        )
    )
    new_spans = """CASE
        WHEN cut IS NULL THEN if(inner, array(), array(span))
        WHEN position = cut THEN array(span, cut)
        ELSE array(if(position < cut, span, cut)) END"""
    return (
        lookup_join(with_distances, split_points, _SPAN_KEY)
        .withColumn("span", F.explode(F.expr(new_spans)))
        .select(*_POINT_COLUMNS)
    )


def _simplify_partition(
    tolerance_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Simplify sorted spans, buffering the last span of each batch until it is complete."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(_is_span_start(batch))
        if len(starts):
            yield _simplify_batch(
                pa.concat_batches([*buffered, batch[: starts[-1]]]), tolerance_m
            )
            buffered, batch = [], batch[starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield _simplify_batch(pa.concat_batches(buffered), tolerance_m)


def _is_span_start(points: pa.RecordBatch) -> np.ndarray:
    return points["span"].to_numpy() == points["position"].to_numpy()


def _simplify_batch(points: pa.RecordBatch, tolerance_m: float) -> pa.RecordBatch:
    """Simplify a batch of complete spans, with one vectorized pass per recursion level."""
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    is_start = _is_span_start(points)
    keep_mask = is_start | np.roll(is_start, -1)
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        # Pending points form runs of consecutive rows, each between two retained points.
        is_run_start = np.diff(pending, prepend=-2) > 1
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        a = (pending[run_starts] - 1)[run_ids]
        b = (np.maximum.reduceat(pending, run_starts) + 1)[run_ids]
        dx = x[b] - x[a]
        dy = y[b] - y[a]
        px = x[pending] - x[a]
        py = y[pending] - y[a]
        length_sq = dx * dx + dy * dy
        fraction = np.clip(
            (px * dx + py * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1
        )
        distances = np.hypot(px - fraction * dx, py - fraction * dy)
        is_max = (
            distances >= np.maximum.reduceat(distances, run_starts)[run_ids] - TIE_M
        )
        farthest = np.minimum.reduceat(
            np.where(is_max, np.arange(len(distances)), len(distances)), run_starts
        )
        should_split = distances[farthest] > tolerance_m
        keep_mask[pending[farthest[should_split]]] = True
        pending = pending[should_split[run_ids] & ~keep_mask[pending]]
    # Deduplicate shared endpoints: a span's first point is emitted by the previous span.
    keep_mask &= ~is_start | (points["position"].to_numpy() == 0)
    return points.select(["trace_id", "position", "sk_f_lect"]).filter(keep_mask)
