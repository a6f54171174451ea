"""Road network and map-matching queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.analytics import network, routes
from curbline.functions.projection import PLANE, with_plane_position
from curbline.operators.joins import lookup_join
from curbline.operators.road_match import match_reads
from curbline.plans import roads
from curbline.queries.workspace import Workspace
from curbline.sources import geojson, open_data
from curbline.sources.files import write_documents

# When a segment appears in multiple map sheets, the last in this sort order takes precedence.
_SHEET_ORDER = ("published_at", "file_id")


def road_network_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the roads table from a folder of GeoJSON map sheets, and return the result."""
    workspace = Workspace(spark, data_dir)
    road_files = workspace.table("road_files").withColumn(
        "file_name", F.concat("file_id", F.lit(".geojson"))
    )
    write_documents(
        road_files, workspace.folder("sheets"), F.col("file_name"), F.col("json_text")
    )
    documents = geojson.read_documents(spark, workspace.folder("sheets")).drop(
        "modified_at"
    )
    with_metadata = lookup_join(
        documents, road_files.drop("json_text"), ["file_name"], spread_by=["file_name"]
    )
    roads.load_network(workspace.warehouse, with_metadata, _SHEET_ORDER)
    return (
        workspace.warehouse.roads()
        .read()
        .selectExpr(
            "segment",
            "file_id",
            *geojson.TEXT_PROPERTIES,
            *geojson.INTEGER_PROPERTIES,
            "array_size(vertices) AS vertex_count",
            "vertices[0].x AS start_x",
            "vertices[0].y AS start_y",
            "element_at(vertices, -1).x AS end_x",
            "element_at(vertices, -1).y AS end_y",
        )
    )


def road_edition_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next edition into the network, and return each road's merge outcome."""
    workspace = Workspace(spark, data_dir)
    roads.replace_roads(workspace.warehouse, workspace.roads)
    merged = roads.upsert_edition(workspace.warehouse, _load_next_edition(workspace))
    return merged.selectExpr(
        "segment",
        "outcome",
        "nom_voie",
        "nb_places",
        "array_size(vertices) AS vertex_count",
    )


def rematch_after_road_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reads whose segment changes when the next road edition is merged."""
    workspace = Workspace(spark, data_dir)
    merged = roads.build_merged_network(workspace.roads, _load_next_edition(workspace))
    return network.find_changed_matches(workspace.spread_reads, workspace.roads, merged)


def open_data_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load saved open-data responses, and return their records along with any failed responses."""
    workspace = Workspace(spark, data_dir)
    roads.load_time_limits(workspace.warehouse, workspace.table("portal_responses"))
    records, failures = (
        workspace.warehouse.table(name).read()
        for name in ("time_limit_signs", "failed_responses")
    )
    failures = failures.select(
        "response_id",
        F.lit(open_data.PLACEHOLDER_RECORD_NO).alias("record_no"),
        "error_message",
    )
    return records.unionByName(failures, allowMissingColumns=True)


def reproject_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each read's position to planar coordinates in metres, and back to degrees."""
    projected = with_plane_position(Workspace(spark, data_dir).spread_reads)
    return PLANE.to_degrees(projected, "x", "y").selectExpr(
        "sk_f_lect",
        "x AS easting",
        "y AS northing",
        "longitude AS longitude_back",
        "latitude AS latitude_back",
    )


def nearest_road_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each read to the nearest road within 50 m, with its offset and position along it."""
    workspace = Workspace(spark, data_dir)
    matched = match_reads(workspace.spread_reads, workspace.roads)
    return matched.select(
        "sk_f_lect", "segment", "offset_m", "distance_sur_segment", "fraction"
    )


def road_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate points every 25 m along each road, to convert linear positions to coordinates."""
    return network.generate_stations(Workspace(spark, data_dir).roads)


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the road network, including isolated subnetworks."""
    return network.find_road_components(Workspace(spark, data_dir).roads)


def drive_distance_from_arterials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each junction's legal driving distance to and from the arterial roads."""
    return network.arterial_distances(Workspace(spark, data_dir).roads)


def trace_map_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match whole traces to connected roads, and return each read's segment."""
    workspace = Workspace(spark, data_dir)
    matched = routes.match_traces(workspace.spread_reads, workspace.roads, keep=())
    return matched.select("sk_f_lect", "trace_id", "segment", "trace_cost")


def trace_snapped_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each read to its map-matched street, and return its position along that street."""
    workspace = Workspace(spark, data_dir)
    return routes.snap_reads_to_roads(workspace.spread_reads, workspace.roads)


def driven_route_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the sequence of streets in each patrol trace, including those without reads."""
    workspace = Workspace(spark, data_dir)
    return routes.reconstruct_routes(workspace.spread_reads, workspace.roads)


def _load_next_edition(workspace: Workspace) -> DataFrame:
    return roads.get_latest_roads(
        geojson.parse_road_features(workspace.table("road_files")), _SHEET_ORDER
    )
