"""Load input tables from a directory with one Parquet dataset per table, `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from curbline import schemas
from curbline.sources.files import Location, escape_glob

_SMALL_TABLE_BYTES = 128 * 1024
_SPLIT_BYTES = 128 * 1024 * 1024

TABLES = {
    "plate_reads": schemas.READS,
    "plate_registry": schemas.REGISTRY,
    "feed_files": "file_path string, arrived_at timestamp, csv_text string",
    "patrol_feed": """
        file_path string, line_no int, delivered_on date, timestamp_utc string,
        timestamp_local string, patroller_id string, infraction string, latitude string,
        longitude string, license_plate string, license_plate_state string""",
    "scan_feed": """
        file_path string, line_no int, delivered_on date, time_seen string, scan_side string,
        latitude string, longitude string, plate string""",
    "study_requests": """
        request_id bigint, id_projet bigint, no_demande string,
        dates_collecte array<struct<date_from: date, date_to: date>>, project_path string""",
    "origin_replies": """
        reply_id bigint, champ2 bigint, no_plaq string, code_postal string, plaque_valide string,
        municipalite string, received_at timestamp""",
    "position_fixes": "fix_id bigint, sk_f_lect bigint, point_wkt string, issued_at timestamp",
    "road_segments": """
        id_trc bigint, nom_voie string, classe int, sens_cir int, arrondissement string,
        nb_places int, vertices array<struct<x: double, y: double>>""",
    "road_files": "file_id bigint, published_at timestamp, json_text string",
    "portal_responses": """
        response_id bigint, fetched_at timestamp, status_code int, json_text string""",
    "study_zones": "zone_id bigint, id_projet bigint, zone_name string, boundary_wkt string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(
        escape_glob(f"{data_dir}/{table}.parquet")
    )


def load_repartitioned(
    spark: SparkSession, data_dir: str, table: str, *keys: str
) -> DataFrame:
    """Load a table, repartitioning if it is big enough to use all cores but has too few splits."""
    cores = spark.sparkContext.defaultParallelism
    df = load(spark, data_dir, table)
    path = Location(spark, f"{data_dir}/{table}.parquet")
    if (
        _SMALL_TABLE_BYTES < path.size() / cores < _SPLIT_BYTES
        and path.file_count() < cores
    ):
        return df.repartition(cores, *keys)
    return df
