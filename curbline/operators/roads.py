"""Represent road centrelines as straight edges in projected coordinates (metres).

A road is a row with a `segment` id and its `vertices` in degrees.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.points import in_region
from curbline.functions.projection import PLANE
from curbline.operators.joins import lookup_join

_STRETCH_M = 100


def normalize_road_columns(roads: DataFrame) -> DataFrame:
    """Lowercase column names and rename `id_trc` to `segment` to match the warehouse schema."""
    return roads.toDF(*map(str.lower, roads.columns)).withColumnRenamed(
        "id_trc", "segment"
    )


def is_usable() -> Column:
    """Check that all vertices are non-null and in the region, and at least two are distinct."""
    vertices = F.col("vertices")
    all_in_region = F.forall(
        vertices, lambda v: in_region(v["x"], v["y"]).eqNullSafe(True)
    )
    return all_in_region & F.exists(vertices, lambda v: v != F.get(vertices, 0))


def with_junctions(roads: DataFrame) -> DataFrame:
    """Return usable roads with `first_junction` and `last_junction` ids for their exact endpoints.

    The ids sort from west to east, so an id range covers a compact part of the network.
    """

    def junction_id(vertex: Column) -> Column:
        return F.concat_ws(" ", vertex["x"], vertex["y"])

    return roads.where(is_usable()).withColumns(
        {
            "first_junction": junction_id(F.try_element_at("vertices", F.lit(1))),
            "last_junction": junction_id(F.try_element_at("vertices", F.lit(-1))),
        }
    )


def build_road_edges(roads: DataFrame) -> DataFrame:
    """Explode usable roads into one row per edge, dropping zero-length edges.

    An edge starts at (`x0`, `y0`), `start_m` along its road, and has unit direction (`ux`, `uy`)
    and length `edge_m`. `length_m` is the length of the whole road.
    """
    vertices = roads.where(is_usable()).selectExpr(
        "segment", "posexplode(vertices) AS (place, v)"
    )
    window = "PARTITION BY segment ORDER BY place"
    frame_prefix = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        PLANE.to_plane(vertices, "v.x", "v.y")
        .selectExpr(
            "*", *(f"lead({axis}) OVER ({window}) - {axis} AS d{axis}" for axis in "xy")
        )
        .selectExpr("*", "hypot(dx, dy) AS edge_m")
        .selectExpr(
            "segment",
            f"coalesce(sum(edge_m) OVER ({frame_prefix} 1 PRECEDING), 0D) AS start_m",
            "x AS x0",
            "y AS y0",
            "try_divide(dx, edge_m) AS ux",
            "try_divide(dy, edge_m) AS uy",
            "edge_m",
            f"sum(edge_m) OVER ({frame_prefix} UNBOUNDED FOLLOWING) AS length_m",
        )
        .where("edge_m > 0")
    )


def with_lengths(roads: DataFrame) -> DataFrame:
    """Add `length_m`, which is null for roads that are not usable."""
    lengths = (
        build_road_edges(roads)
        .groupBy("segment")
        .agg(F.max("length_m").alias("length_m"))
    )
    return roads.join(lengths, "segment", "left")


def build_directed_links(roads: DataFrame) -> DataFrame:
    """Build a link per usable road and travel direction, respecting one-way restrictions.

    `direction` is 1 in vertex order and -1 in reverse. A link goes from junction `origin`, at
    projected point `start`, to junction `destination`, at `end`.
    """
    last_vertex = F.expr("struct(x0 + ux * edge_m AS x, y0 + uy * edge_m AS y)")
    geometries = (
        build_road_edges(roads)
        .groupBy("segment")
        .agg(
            F.max("length_m").alias("length_m"),
            F.min_by(F.expr("struct(x0 AS x, y0 AS y)"), "start_m").alias(
                "first_point"
            ),
            F.max_by(last_vertex, "start_m").alias("last_point"),
        )
    )
    both_directions = F.expr("""stack(2,
            1, first_junction, last_junction, first_point, last_point,
            -1, last_junction, first_junction, last_point, first_point
        ) AS (direction, origin, destination, start, end)""")
    links = (
        with_junctions(roads)
        .join(geometries, "segment")
        .select("segment", "length_m", "sens_cir", both_directions)
    )
    return links.where("NOT sens_cir <=> -direction").drop("sens_cir")


def interpolate(positions: DataFrame, roads: DataFrame) -> DataFrame:
    """Add the `longitude` and `latitude` at `distance_sur_segment` metres along `segment`.

    Positions that are not on a usable road get nulls.
    """
    first_bucket, last_bucket = (
        f"floor({end} / {_STRETCH_M})" for end in ("start_m", "(start_m + edge_m)")
    )
    bucketed_edges = build_road_edges(roads).selectExpr(
        "segment",
        f"explode(sequence({first_bucket}, {last_bucket})) AS _stretch",
        "struct(start_m, edge_m, x0, y0, ux, uy) AS edge",
    )
    edge_lookup = bucketed_edges.groupBy("segment", "_stretch").agg(
        F.collect_list("edge").alias("_edges")
    )
    bucketed_positions = positions.withColumn(
        "_stretch", F.floor(F.col("distance_sur_segment") / _STRETCH_M)
    )
    containing_edges = "filter(_edges, e -> distance_sur_segment BETWEEN e.start_m AND e.start_m + e.edge_m)"
    matched = lookup_join(
        bucketed_positions, edge_lookup, ["segment", "_stretch"], "left"
    ).selectExpr(
        *(f"`{name}`" for name in positions.columns),
        f"array_max({containing_edges}) AS _edge",
    )
    distance_along = "(distance_sur_segment - _edge.start_m)"
    x = f"_edge.x0 + {distance_along} * _edge.ux"
    y = f"_edge.y0 + {distance_along} * _edge.uy"
    return PLANE.to_degrees(matched, x, y).drop("_edge")
