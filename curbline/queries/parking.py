"""Reports and models for patrols and parking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.analytics import models, parking, patrols, plates
from curbline.functions.clock import parse_local_datetime
from curbline.operators import laps
from curbline.queries.workspace import Workspace
from curbline.scratch import checkpoint
from curbline.sources import open_data

# Models are trained on data before this local date, and score data from this date onward.
TRAINING_ENDS = date(2023, 7, 1)


def patrol_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's passes along each segment, with gapless ids and travel direction."""
    numbered_laps = laps.with_lap_ids(_build_laps(Workspace(spark, data_dir)))
    return numbered_laps.select(
        *laps.LAP_KEY,
        "id_tour",
        "horodatage_tour",
        "end_time",
        "read_count",
        "plates",
        "direction"
    )


def patrol_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's reads into shifts, with distance covered and infractions found."""
    return patrols.sessionize_shifts(Workspace(spark, data_dir).reads)


def patrol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's patrol frequency and longest coverage gap."""
    workspace = Workspace(spark, data_dir)
    return patrols.coverage(_build_laps(workspace), workspace.roads)


def simplified_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each patrol trace to the reads needed to draw it within a 15-metre tolerance."""
    return patrols.simplify_traces(Workspace(spark, data_dir).spread_reads)


def segment_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and peak parking occupancy per street and hour, for weekdays and weekends."""
    workspace = Workspace(spark, data_dir)
    return parking.hourly_occupancy(_build_laps(workspace), workspace.roads)


def curb_side_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars that arrived, stayed or left between laps on each side of a street."""
    workspace = Workspace(spark, data_dir)
    return parking.curb_turnover(workspace.spread_reads, workspace.roads)


def parking_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each car's sightings on a street into stays with observed durations."""
    workspace = Workspace(spark, data_dir)
    return parking.sessionize_stays(workspace.spread_reads, workspace.roads)


def time_limit_overstays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed stays with the posted time limit, per street."""
    workspace = Workspace(spark, data_dir)
    limits = open_data.get_strictest_time_limits(
        open_data.parse_response_records(workspace.table("portal_responses"))
    )
    return parking.detect_overstays(
        parking.sessionize_stays(workspace.spread_reads, workspace.roads),
        limits,
        workspace.roads,
    )


def plate_visit_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each plate's visits and usual street to distinguish residents from visitors."""
    workspace = Workspace(spark, data_dir)
    return plates.visit_profiles(workspace.spread_reads, workspace.roads)


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates flagged on multiple days, with their peak 30-day window."""
    return plates.repeat_offenders(Workspace(spark, data_dir).reads)


def infraction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reads, plates and infraction rates by district and month, with subtotals."""
    workspace = Workspace(spark, data_dir)
    return parking.infraction_rollup(workspace.spread_reads, workspace.roads)


def infraction_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense spatial clusters of infractions."""
    return parking.infraction_hotspots(Workspace(spark, data_dir).reads)


def read_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reads into square grid cells at three zoom levels."""
    return parking.density_grid(Workspace(spark, data_dir).reads)


def infraction_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an infraction risk model on reads before the cutoff, and score the rest."""
    workspace = Workspace(spark, data_dir)
    features = checkpoint(
        models.risk_features(workspace.spread_reads, workspace.roads)
    ).frame
    models.fit_infraction_risk(features, TRAINING_ENDS, workspace.folder("model"))
    holdout = features.where(F.col("date_lecture") >= TRAINING_ENDS)
    return models.score_infraction_risk(holdout, workspace.folder("model"))


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted car counts for holdout laps, using a model of earlier laps."""
    workspace = Workspace(spark, data_dir)
    observed = checkpoint(
        _build_laps(workspace).select(
            *laps.VEHICLE_SEGMENT_KEY, "horodatage_tour", "plates"
        )
    ).frame
    cutoff = parse_local_datetime(TRAINING_ENDS.isoformat())
    models.fit_occupancy(observed, workspace.roads, cutoff, workspace.folder("model"))
    holdout = observed.where(F.col("horodatage_tour") >= cutoff)
    return models.forecast_occupancy(
        holdout, workspace.roads, workspace.folder("model")
    )


def plate_validity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each registered plate text is a valid plate."""
    workspace = Workspace(spark, data_dir)
    return models.score_plate_validity(workspace.registry, workspace.reads)


def segment_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streets into three clusters by their daily occupancy profile."""
    workspace = Workspace(spark, data_dir)
    return models.cluster_occupancy_profiles(_build_laps(workspace), workspace.roads)


def _build_laps(workspace: Workspace) -> DataFrame:
    return laps.build_laps(workspace.spread_reads, workspace.roads)
