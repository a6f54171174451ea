"""Queries for plate requests, the registry and per-study reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.analytics import studies
from curbline.operators.joins import lookup_join
from curbline.plans import daily, requests
from curbline.queries.workspace import Workspace
from curbline.settings import Settings


def plate_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new plates that each request registers and exports for the origin lookup."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_registry()
    requests.run_requests(
        workspace.warehouse,
        workspace.reads,
        workspace.requests,
        workspace.folder("exports"),
    )
    requested_plates = lookup_join(
        _read_requested_plates(workspace),
        workspace.requests.select("request_id", "no_demande"),
        ["request_id"],
    )
    return requested_plates.selectExpr(
        "request_id",
        "id_projet",
        "no_demande",
        "plaque AS no_plaq",
        "id_plaque AS champ2",
    )


def request_reexport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-export each request's lookup file from the registry and read it back."""
    workspace = Workspace(spark, data_dir)
    requests.reexport(
        workspace.reads,
        workspace.requests,
        workspace.registry,
        workspace.folder("exports"),
    )
    file_stems = workspace.requests.select(
        "request_id", requests.file_stem().alias("file_stem")
    )
    exported = requests.read_exported(workspace.requests, workspace.folder("exports"))
    return lookup_join(exported, file_stems, ["request_id"]).select(
        "request_id", "file_stem", "champ2", "no_plaq"
    )


def ingest_then_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest and request jobs, and summarize coverage and new plates per request."""
    workspace = Workspace(spark, data_dir)
    last_stored_key = workspace.copy_reads()
    workspace.copy_registry()
    settings = Settings(
        warehouse=workspace.warehouse.root,
        load_reads=True,
        patrol_folder=workspace.drop_files(),
        request_plates=True,
        export_root=workspace.folder("exports"),
    )
    daily.run(spark, settings, workspace.requests)
    return studies.request_summary(
        workspace.warehouse.reads().read(),
        workspace.requests,
        _read_requested_plates(workspace),
        last_stored_key,
    )


def apply_origin_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the licensing office's replies into the registry, and return the updated registry."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_registry()
    requests.apply_replies(workspace.warehouse, workspace.table("origin_replies"))
    return workspace.warehouse.registry().read(audit=True).drop("request_id")


def registry_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates registered more than once for a project, and flag conflicting replies."""
    return studies.find_duplicate_registrations(Workspace(spark, data_dir).registry)


def study_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's reads in chronological order, in the analysts' schema."""
    workspace = Workspace(spark, data_dir)
    return studies.study_reads(workspace.reads, workspace.requests)


def study_area_hull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hull enclosing each request's reads."""
    workspace = Workspace(spark, data_dir)
    return studies.study_areas(workspace.reads, workspace.requests)


def study_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request's date ranges for errors and days without reads."""
    workspace = Workspace(spark, data_dir)
    return studies.validate_collection_ranges(workspace.reads, workspace.requests)


def study_origin_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each request's cars by origin, and count those still awaiting a reply."""
    workspace = Workspace(spark, data_dir)
    return studies.origin_breakdown(
        workspace.reads, workspace.requests, workspace.registry
    )


def origin_district_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars by project, home postal area and parking district."""
    workspace = Workspace(spark, data_dir)
    return studies.origin_district_matrix(
        workspace.spread_reads, workspace.requests, workspace.registry, workspace.roads
    )


def study_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plates shared between pairs of requests."""
    workspace = Workspace(spark, data_dir)
    return studies.count_shared_plates(workspace.reads, workspace.requests)


def pseudonymous_study_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pseudonymized reads partitioned by project, and read them back."""
    workspace = Workspace(spark, data_dir)
    export_df = studies.pseudonymize_reads(
        workspace.reads, workspace.requests, workspace.registry
    )
    export_df.write.partitionBy("id_projet").parquet(workspace.folder("projects"))
    return (
        spark.read.schema(export_df.schema)
        .parquet(workspace.folder("projects"))
        .select(*export_df.columns)
    )


def study_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads inside each study boundary, overall and on its project's dates."""
    workspace = Workspace(spark, data_dir)
    return studies.zone_counts(
        workspace.spread_reads, workspace.table("study_zones"), workspace.requests
    )


def study_zone_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's reads within its boundary, by street and position along it."""
    workspace = Workspace(spark, data_dir)
    return studies.zone_positions(
        workspace.spread_reads,
        workspace.table("study_zones"),
        workspace.requests,
        workspace.roads,
    )


def approx_study_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plates per request and project from persisted daily sketches."""
    workspace = Workspace(spark, data_dir)
    sketches = workspace.warehouse.table("daily_plate_sketches")
    sketches.overwrite(studies.daily_plate_sketches(workspace.reads))
    return studies.estimate_distinct_plates(sketches.read(), workspace.requests)


def _read_requested_plates(workspace: Workspace) -> DataFrame:
    return (
        workspace.warehouse.registry()
        .read(audit=True)
        .where(F.col("request_id").isNotNull())
    )
