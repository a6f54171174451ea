"""Fixed-radius proximity searches on points with planar coordinates `x` and `y`."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.points import distance
from curbline.operators.joins import join_many_to_many, lookup_join
from curbline.scratch import Measured, checkpoint, spill

# Size limits on the smaller and larger part of a pair for a point-by-point comparison.
_SMALL_GROUP_POINTS = 32
_LARGE_GROUP_POINTS = 10_000


def join_within_radius(
    points: DataFrame, centres: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the centres within `radius_m` that also match on the join keys `on`.

    Adds the centre's columns as the struct `centre`, and `distance_m`. Grid cells are as wide as
    the search diameter, so each centre is replicated to four cells and every pair is found exactly
    once.
    """
    padded_radius = radius_m + 0.001
    cell_cols = {f"_cell_{axis}": F.col(axis) / (2 * padded_radius) for axis in "xy"}
    centre_cells = centres.withColumn(
        "centre", F.struct(*(c for c in centres.columns if c not in on))
    )
    for name, coord in cell_cols.items():
        centre_cells = centre_cells.withColumn(
            name, F.explode(F.sequence(F.floor(coord - 0.5), F.floor(coord + 0.5)))
        )
    point_cells = points.withColumns(
        {name: F.floor(coord) for name, coord in cell_cols.items()}
    )
    pairs = join_many_to_many(
        point_cells, centre_cells.select(*on, *cell_cols, "centre"), [*on, *cell_cols]
    ).drop(*cell_cols)
    distance_m = distance(F.struct("x", "y"), F.col("centre"))
    return pairs.withColumn("distance_m", distance_m).where(
        F.col("distance_m") <= radius_m
    )


def find_nearby_groups(
    points: DataFrame, pairs: DataFrame, radius_m: float
) -> DataFrame:
    """Return the group pairs (`a`, `b`) whose closest points are within `radius_m` of each other.

    `points` holds each `group`'s distinct positions. Two large groups are never compared point by
    point. Most pairs are resolved by their bounding boxes or by one sample point from each group.
    Otherwise, both groups are split into quadrants and the check is repeated on those.
    """
    parts = points.selectExpr("struct(`group`, '' AS quarter) AS part", "x", "y")
    candidates = pairs.selectExpr(
        "a",
        "b",
        "struct(a AS `group`, '' AS quarter) AS part_a",
        "struct(b AS `group`, '' AS quarter) AS part_b",
    )
    matches = []
    while True:
        classified = _classify_pairs(parts, candidates, radius_m)
        matches.append(_confirm_pairs(parts, classified, radius_m))
        if not classified.totals["open"]:
            return reduce(DataFrame.union, matches).distinct()
        matches[-1] = checkpoint(matches[-1].distinct()).frame
        unresolved = lookup_join(
            classified.frame.where("open"), matches[-1], ["a", "b"], "left_anti"
        )
        parts, candidates = _split_into_quadrants(parts, spill(unresolved).frame)


def _classify_pairs(
    parts: DataFrame, candidates: DataFrame, radius_m: float
) -> Measured:
    """Prune pairs by bounding-box distance; flag matches as `sure` and pairs to split as `open`."""
    boxes = parts.groupBy("part").agg(
        F.expr(
            """struct(count(1) AS points, min(struct(x, y)) AS example,
                min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north) AS box"""
        )
    )
    with_boxes = candidates
    for side in "ab":
        with_boxes = with_boxes.join(
            boxes.toDF(f"part_{side}", f"box_{side}"), f"part_{side}"
        )
    box_distance = F.expr(
        """hypot(greatest(box_a.west - box_b.east, box_b.west - box_a.east, 0D),
            greatest(box_a.south - box_b.north, box_b.south - box_a.north, 0D))"""
    )
    is_match = distance(F.col("box_a.example"), F.col("box_b.example")) <= radius_m
    size_cols = ("box_a.points", "box_b.points")
    is_large = (F.least(*size_cols) > _SMALL_GROUP_POINTS) | (
        F.greatest(*size_cols) > _LARGE_GROUP_POINTS
    )
    classified = with_boxes.where(box_distance <= radius_m + 0.001).withColumns(
        {"sure": is_match, "open": ~is_match & is_large}
    )
    return checkpoint(classified, open=F.count_if("open"))


def _confirm_pairs(
    parts: DataFrame, classified: Measured, radius_m: float
) -> DataFrame:
    """Return the `sure` pairs plus the small pairs confirmed by point-by-point comparison."""
    smaller_first = (
        "if(box_a.points <= box_b.points, array(part_a, part_b), array(part_b, part_a))"
    )
    small_pairs = classified.frame.where("NOT sure AND NOT open").selectExpr(
        "a", "b", f"{smaller_first}[0] AS part", f"{smaller_first}[1] AS other"
    )
    probes = lookup_join(parts, classified.narrow(small_pairs), ["part"]).selectExpr(
        "a", "b", "other AS part", "struct(x, y) AS probe"
    )
    matches = lookup_join(parts, probes, ["part"]).where(
        distance(F.struct("x", "y"), F.col("probe")) <= radius_m
    )
    return matches.select("a", "b").union(
        classified.frame.where("sure").select("a", "b")
    )


def _split_into_quadrants(
    parts: DataFrame, unresolved: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split unresolved parts at their bounding-box centres and generate all quadrant pairs."""
    boxes = unresolved.selectExpr(
        "stack(2, part_a, box_a, part_b, box_b) AS (part, box)"
    ).distinct()
    quadrant = (
        "int(x > (box.west + box.east) / 2) + 2 * int(y > (box.south + box.north) / 2)"
    )

    def build_child_sql(part_col: str, quadrant_sql: str) -> str:
        return f"struct({part_col}.`group`, concat({part_col}.quarter, {quadrant_sql}) AS quarter) AS {part_col}"

    child_parts = lookup_join(parts, boxes, ["part"]).selectExpr(
        build_child_sql("part", quadrant), "x", "y"
    )
    candidates = unresolved.selectExpr("*", "explode(sequence(0, 15)) AS n").selectExpr(
        "a",
        "b",
        build_child_sql("part_a", "n div 4"),
        build_child_sql("part_b", "n % 4"),
    )
    return spill(child_parts).frame, candidates
