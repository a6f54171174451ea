"""Point-in-polygon join between reads and hand-drawn zones.

Degrees are treated as planar coordinates, scaled to units of the last stored decimal place. These
are integers that a double represents exactly, so a read on a boundary is always detected.

The first equi-join finds the zones whose bounding box contains a read, using a grid whose cell size
scales with the zone. The second fetches only the zone's edges in the read's latitude band.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.arrays import build_transform_sql
from curbline.functions.fields import evaluate_once
from curbline.functions.points import is_finite
from curbline.operators.joins import lookup_join
from curbline.schemas import COORDINATE
from curbline.scratch import checkpoint

_UNITS_PER_DEGREE = 10**COORDINATE.scale
_MAX_COORDINATE_UNITS = 100.0 * _UNITS_PER_DEGREE
_NUMBER_PATTERN = r"([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)"
_VERTEX_PATTERN = rf"^\s*{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}\s*\z"
_POLYGON_PATTERN = r"(?s)^\s*(?i:POLYGON)\s*\(\s*\((.*)\)\s*\)\s*\z"
_CROSSES, _TOUCHES = 1, 2


def parse_boundary_edges(zones: DataFrame) -> DataFrame:
    """Return the edges (`x1`, `y1`) to (`x2`, `y2`) of each zone with a valid `boundary_wkt`.

    A valid boundary is a two-dimensional POLYGON whose rings are all closed and have at least
    four finite points.
    """
    rings = F.split(
        F.regexp_extract("boundary_wkt", _POLYGON_PATTERN, 1), r"\)\s*,\s*\("
    )
    raw_vertices = zones.select(
        "zone_id", F.posexplode(rings).alias("ring", "text")
    ).select(
        "zone_id", "ring", F.posexplode(F.split("text", ",")).alias("place", "text")
    )
    x, y = (
        _parse_scaled_coordinate(F.regexp_extract("text", _VERTEX_PATTERN, group))
        for group in (1, 2)
    )
    vertices = (
        evaluate_once(raw_vertices, x1=x, y1=y).drop("text").repartition("zone_id")
    )

    ring_window = Window.partitionBy("zone_id", "ring").orderBy("place")
    vertex = F.struct("x1", "y1")
    is_last = F.lead("place").over(ring_window).isNull()
    closes_ring = (F.col("place") >= 3) & (vertex == F.first(vertex).over(ring_window))
    is_valid = (
        is_finite(F.col("x1")) & is_finite(F.col("y1")) & (~is_last | closes_ring)
    )
    edges = vertices.withColumns(
        {
            "x2": F.lead("x1").over(ring_window),
            "y2": F.lead("y1").over(ring_window),
            "sound": is_valid.eqNullSafe(True),
        }
    )
    validated = edges.withColumn(
        "sound", F.bool_and("sound").over(Window.partitionBy("zone_id"))
    )
    return validated.where("sound AND x2 IS NOT NULL").select(
        "zone_id", "x1", "y1", "x2", "y2"
    )


def join_reads_to_zones(reads: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per read and containing `zone_id`, given edges from `parse_boundary_edges`.

    A read is inside if it lies on a ring or within an odd number of rings (the even-odd rule).
    """
    boxes = _compute_bounding_boxes(edges)
    cells = checkpoint(_explode_box_cells(boxes), sizes=F.collect_set("_size"))
    points = reads.withColumns(
        {
            "_x": (F.col("longitude") * _UNITS_PER_DEGREE).cast("long").cast("double"),
            "_y": (F.col("latitude") * _UNITS_PER_DEGREE).cast("long").cast("double"),
        }
    )
    cell_sizes = F.lit(list(cells.totals["sizes"])).cast("array<long>")
    point_cells = points.withColumn("_size", F.explode(cell_sizes)).selectExpr(
        "*", "floor(_x / _size) AS _cell_x", "floor(_y / _size) AS _cell_y"
    )
    candidates = (
        lookup_join(point_cells, cells, ["_size", "_cell_x", "_cell_y"])
        .where("_x BETWEEN _west AND _east AND _y BETWEEN _south AND _north")
        .selectExpr("*", "floor(_y / _band_height) AS _band")
    )
    with_edges = lookup_join(
        candidates, _group_edges_by_band(edges, boxes), ["zone_id", "_band"]
    )
    intersections = with_edges.selectExpr(
        "*", f"{build_transform_sql('_edges', _edge_intersection_sql)} AS _met"
    )
    is_inside = F.array_contains("_met", _TOUCHES) | (
        F.size(F.array_remove("_met", 0)) % 2 == 1
    )
    return (
        evaluate_once(intersections, _inside=is_inside)
        .where("_inside")
        .select(*reads.columns, "zone_id")
    )


def _parse_scaled_coordinate(text: Column) -> Column:
    exact = (text.try_cast("decimal(24,20)") * _UNITS_PER_DEGREE).cast("double")
    return F.coalesce(exact, text.try_cast("double") * _UNITS_PER_DEGREE)


def _compute_bounding_boxes(edges: DataFrame) -> DataFrame:
    """Compute each zone's band height and bounding box, clipped to the reads' coordinate range."""
    # Using the average edge height keeps the band table about twice the size of the edge table.
    band_height = F.floor(F.avg(F.abs(F.col("y2") - F.col("y1")))) + 1.0
    boxes = edges.groupBy("zone_id").agg(
        F.greatest(F.min("x1"), F.lit(-_MAX_COORDINATE_UNITS)).alias("_west"),
        F.least(F.max("x1"), F.lit(_MAX_COORDINATE_UNITS)).alias("_east"),
        F.greatest(F.min("y1"), F.lit(-_MAX_COORDINATE_UNITS)).alias("_south"),
        F.least(F.max("y1"), F.lit(_MAX_COORDINATE_UNITS)).alias("_north"),
        band_height.alias("_band_height"),
    )
    return boxes.where("_west <= _east AND _south <= _north")


def _explode_box_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into the cells it overlaps (at most 5 by 5); cell sizes are powers of 4."""
    extent = "greatest(_east - _west, _north - _south, 1D)"
    return (
        boxes.selectExpr("*", f"bigint(pow(4, floor(log(4, {extent})))) AS _size")
        .selectExpr(
            "*",
            "explode(sequence(floor(_west / _size), floor(_east / _size))) AS _cell_x",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(_south / _size), floor(_north / _size))) AS _cell_y",
        )
    )


def _group_edges_by_band(edges: DataFrame, boxes: DataFrame) -> DataFrame:
    start_band, end_band = (
        f"floor(least(greatest({y}, _south), _north) / _band_height)"
        for y in ("y1", "y2")
    )
    edge_bands = edges.join(boxes, "zone_id").selectExpr(
        "zone_id",
        f"explode(sequence({start_band}, {end_band})) AS _band",
        "struct(x1, y1, x2, y2) AS edge",
    )
    return edge_bands.groupBy("zone_id", "_band").agg(
        F.collect_list("edge").alias("_edges")
    )


def _edge_intersection_sql(edge: str) -> str:
    """Build SQL to test whether the point lies on `edge` or its eastward ray crosses it."""
    x1, y1, x2, y2 = (
        f"({edge}.{coord} - _{coord[0]})" for coord in ("x1", "y1", "x2", "y2")
    )
    cross_product = f"({x1} * {y2} - {x2} * {y1})"
    return f"""CASE
        WHEN {cross_product} = 0 AND {x1} * {x2} <= 0 AND {y1} * {y2} <= 0 THEN {_TOUCHES}
        WHEN ({y1} > 0) != ({y2} > 0) AND ({cross_product} > 0) = ({y2} > 0) THEN {_CROSSES}
        ELSE 0 END"""
