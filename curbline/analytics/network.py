"""Checks and derived tables for the road network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.projection import located_on_plane
from curbline.operators.graphs import connected_components, compute_shortest_distances
from curbline.operators.joins import lookup_join
from curbline.operators.road_match import ON_ROAD_M, RoadIndex
from curbline.operators.roads import (
    interpolate,
    build_directed_links,
    with_junctions,
    with_lengths,
)
from curbline.scratch import checkpoint

ARTERIAL_CLASS = 3


def generate_stations(roads: DataFrame, spacing_m: float = 25) -> DataFrame:
    """Generate a point every `spacing_m` along each usable road, starting at its first vertex."""
    last_station = F.floor(F.col("length_m") / spacing_m).cast("int")
    stations = with_lengths(roads).select(
        "segment", F.explode(F.sequence(F.lit(0), last_station)).alias("station_no")
    )
    positions = stations.withColumn(
        "distance_sur_segment", F.col("station_no") * float(spacing_m)
    )
    return interpolate(positions, roads).drop("distance_sur_segment")


def find_road_components(roads: DataFrame) -> DataFrame:
    """Find the network's connected components, each identified by its smallest segment id."""
    edges = checkpoint(
        with_lengths(with_junctions(roads)).selectExpr(
            "segment", "length_m", "first_junction AS a", "last_junction AS b"
        )
    ).frame
    labelled_edges = lookup_join(
        edges, connected_components(edges).toDF("a", "piece"), ["a"]
    )
    totals = labelled_edges.groupBy("piece").agg(
        F.min("segment").alias("component"),
        F.count("*").alias("component_segments"),
        F.sum("length_m").alias("component_length_m"),
    )
    return lookup_join(labelled_edges, totals, ["piece"]).select(
        "segment", *totals.columns[1:]
    )


def arterial_distances(roads: DataFrame) -> DataFrame:
    """Compute the shortest legal driving distance from an arterial road to each junction and back.

    A junction is identified by its smallest (`segment`, `road_end`). A null distance means that no
    route exists, because the junction is disconnected or cut off by one-way restrictions.
    """
    junctions = checkpoint(
        with_junctions(roads)
        .selectExpr(
            "segment",
            "classe",
            "posexplode(array(first_junction, last_junction)) AS (road_end, junction)",
        )
        .groupBy("junction")
        .agg(
            F.min(F.struct("segment", "road_end")).alias("name"),
            F.max(F.col("classe") == ARTERIAL_CLASS).alias("arterial"),
        )
    ).frame
    # Compute both directions in one search, using a reversed copy of the graph for outbound routes.
    edges = build_directed_links(roads).selectExpr(
        """stack(2, 'in ' || origin, 'in ' || destination, 'out ' || destination, 'out ' || origin)
            AS (origin, destination)""",
        "length_m AS length",
    )
    nodes = junctions.selectExpr(
        "*", "posexplode(array('in ' || junction, 'out ' || junction)) AS (way, node)"
    )
    distances = compute_shortest_distances(
        nodes.where("arterial").select("node"), edges
    )
    return (
        nodes.join(distances, "node", "left")
        .groupBy("name.segment", "name.road_end")
        .agg(
            F.expr("min(distance) FILTER (WHERE way = 0) AS inbound_m"),
            F.expr("min(distance) FILTER (WHERE way = 1) AS outbound_m"),
        )
    )


def find_changed_matches(
    reads: DataFrame, old_roads: DataFrame, new_roads: DataFrame
) -> DataFrame:
    """Return reads that gain, lose or change their road match between the old and new networks.

    Both networks are matched in a single pass, without shuffling the reads.
    """
    points = located_on_plane(reads).select("sk_f_lect", "x", "y")
    for segment_col, roads in (("old_segment", old_roads), ("new_segment", new_roads)):
        matched = RoadIndex.build(roads, ON_ROAD_M).nearest(
            points, ["sk_f_lect"], "left"
        )
        points = matched.select(*points.columns, F.col("segment").alias(segment_col))
    outcome = """CASE
        WHEN old_segment IS NULL THEN 'gained'
        WHEN new_segment IS NULL THEN 'lost'
        ELSE 'moved' END"""
    return points.where("NOT old_segment <=> new_segment").selectExpr(
        "* EXCEPT (x, y)", f"{outcome} AS outcome"
    )
