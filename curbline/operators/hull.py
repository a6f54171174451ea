"""Exact convex hulls of stored coordinates.

The hull of a union is the hull of its subsets' hulls. Each partition is reduced to its hull
vertices before any shuffle, and the partial hulls are then merged in two stages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.schemas import COORDINATE

_CORNER_SCHEMA = "group long, corner_no int, x long, y long"
_MERGE_TASKS_PER_GROUP = 64
_UNITS_PER_DEGREE = 10**COORDINATE.scale

Point = tuple[int, int]


def compute_convex_hulls(points: DataFrame, group_col: str) -> DataFrame:
    """Compute the hull of `longitude` and `latitude` for each value of the bigint `group_col`.

    `corner_no` runs counter-clockwise from the vertex with the lowest longitude, then latitude.
    Points along an edge are not vertices, so collinear points yield only their two endpoints.
    """
    scaled_points = points.select(
        F.col(group_col).cast("long").alias("group"),
        (F.col("longitude") * _UNITS_PER_DEGREE).cast("long").alias("x"),
        (F.col("latitude") * _UNITS_PER_DEGREE).cast("long").alias("y"),
    )
    salt = F.pmod(F.xxhash64("x", "y"), F.lit(_MERGE_TASKS_PER_GROUP))
    vertices = (
        scaled_points.mapInArrow(_compute_partition_hulls, _CORNER_SCHEMA)
        .repartition("group", salt)
        .mapInArrow(_compute_partition_hulls, _CORNER_SCHEMA)
        .repartition("group")
        .mapInArrow(_compute_partition_hulls, _CORNER_SCHEMA)
    )
    x, y = (
        (F.col(c).cast("decimal(13,0)") / _UNITS_PER_DEGREE).cast(COORDINATE)
        for c in "xy"
    )
    return vertices.select(
        F.col("group").alias(group_col),
        "corner_no",
        x.alias("longitude"),
        y.alias("latitude"),
    )


def _compute_partition_hulls(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hulls: dict[int, list[Point]] = {}
    for batch in batches:
        groups, x, y = (batch[name].to_numpy() for name in ("group", "x", "y"))
        for group in np.unique(groups).tolist():
            mask = groups == group
            hulls[group] = _compute_hull(
                [*hulls.get(group, ()), *_drop_interior_points(x[mask], y[mask])]
            )
    for group, vertices in hulls.items():
        x, y = np.array(vertices, dtype=np.int64).T
        corner_numbers = np.arange(1, len(x) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                "group": np.full(len(x), group),
                "corner_no": corner_numbers,
                "x": x,
                "y": y,
            }
        )


def _drop_interior_points(x: np.ndarray, y: np.ndarray) -> Iterator[Point]:
    """Drop the points that are clearly inside the octagon of extreme points.

    Coordinate products overflow 64 bits, so this test uses floating point and keeps any point
    within rounding error of an edge. `_compute_hull` performs the exact test.
    """
    directions = ((1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1))
    extremes = list(
        dict.fromkeys(int(np.argmax(dx * x + dy * y)) for dx, dy in directions)
    )
    inside = np.ones(len(x), dtype=bool)
    for i, j in zip(extremes, [*extremes[1:], extremes[0]], strict=True):
        left = float(x[j] - x[i]) * (y - y[i])
        right = float(y[j] - y[i]) * (x - x[i])
        inside &= left - right > 1e-12 * (np.abs(left) + np.abs(right))
    return zip(x[~inside].tolist(), y[~inside].tolist(), strict=True)


def _compute_hull(points: list[Point]) -> list[Point]:
    """Compute the hull with Andrew's monotone chain (1979), using exact integer arithmetic."""
    sorted_points = sorted(set(points))
    if len(sorted_points) <= 2:
        return sorted_points
    return (
        _build_half_hull(sorted_points)[:-1]
        + _build_half_hull(sorted_points[::-1])[:-1]
    )


def _build_half_hull(points: list[Point]) -> list[Point]:
    chain: list[Point] = []
    for x, y in points:
        while len(chain) >= 2:
            (ax, ay), (bx, by) = chain[-2:]
            if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                break
            chain.pop()
        chain.append((x, y))
    return chain
