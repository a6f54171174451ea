"""Data quality audits of equipment, positions and plate texts."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analytics import patrols, plates, quality, vendors
from curbline.queries.workspace import Workspace


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's high-water mark and the lag of each vehicle's latest read behind it."""
    return quality.high_water_marks(Workspace(spark, data_dir).reads)


def feed_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patrol units whose local timestamps are inconsistent with their UTC timestamps."""
    return quality.clock_errors(Workspace(spark, data_dir).table("patrol_feed"))


def vehicle_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing positions, unread plates, duplicates and stale columns per vehicle and day."""
    return quality.daily_quality(Workspace(spark, data_dir).reads)


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-read position outliers in each vehicle's trace."""
    return quality.detect_position_jumps(Workspace(spark, data_dir).reads)


def gps_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate positions for reads without a GPS fix."""
    return quality.interpolate_missing_positions(Workspace(spark, data_dir).reads)


def wrong_segment_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reads matched to a segment that their vehicle was not driving on."""
    workspace = Workspace(spark, data_dir)
    return quality.find_outlier_matches(workspace.spread_reads, workspace.roads)


def approx_offset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of read-to-road distance for each vehicle."""
    workspace = Workspace(spark, data_dir)
    return quality.offset_quantiles(workspace.spread_reads, workspace.roads)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 reads per vehicle and month for review on a map."""
    return quality.inspection_sample(Workspace(spark, data_dir).reads)


def cross_vendor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each second-vendor read to the closest first-vendor read around the same time."""
    return vendors.compare_vendor_reads(Workspace(spark, data_dir).spread_reads)


def swapped_side_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which a vehicle has a suspected left-right swap."""
    workspace = Workspace(spark, data_dir)
    return patrols.flag_swapped_side_months(
        patrols.add_read_side(workspace.spread_reads, workspace.roads)
    )


def swap_period_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the start and end of each vehicle's left-right swap, as bounds for a correction."""
    workspace = Workspace(spark, data_dir)
    return patrols.find_swapped_side_periods(
        patrols.add_read_side(workspace.spread_reads, workspace.roads)
    )


def collapse_repeat_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated camera detections and double-loaded reads into single sightings."""
    return plates.sessionize_sightings(Workspace(spark, data_dir).reads)


def frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plate texts read implausibly often, such as service fleets and signs."""
    return plates.frequent_plates(Workspace(spark, data_dir).reads)


def cloned_plate_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates whose reads imply an impossible travel speed between two locations."""
    return plates.find_suspected_clones(Workspace(spark, data_dir).reads)


def misread_plate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plate texts that differ by one character, read at the same location on the same day."""
    return plates.find_misread_pairs(Workspace(spark, data_dir).reads)


def plate_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the misread variants of each plate under its most likely text."""
    return plates.group_plate_variants(Workspace(spark, data_dir).reads)
