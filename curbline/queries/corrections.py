"""Queries that match a period's reads to roads and correct stored reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.analytics import patrols
from curbline.operators.joins import lookup_join
from curbline.operators.road_match import ON_ROAD_M, RoadIndex
from curbline.plans import corrections, ingest
from curbline.plans.corrections import SideSwap
from curbline.plans.matching import Period, build_matched_reads
from curbline.queries.workspace import Workspace
from curbline.schemas import FILE_ORDER

# The known left-right swap: the affected vehicle, the fault's local start and end times, and the
# end of the first correction period.
SWAPPED_VEHICLE = "7e1f0a52-3b6c-4d19-9a40-5c2e8b7d6f01"
FAULT_BEGAN = "2023-01-01 00:00"
FIRST_CORRECTION_ENDED = "2023-10-15 20:00:52"
FAULT_ENDED = "2023-10-18 13:40"

KNOWN_SWAP = SideSwap(SWAPPED_VEHICLE, Period.local(FAULT_BEGAN, FAULT_ENDED))

_POSITION = ("double(longitude) AS longitude", "double(latitude) AS latitude")


def matched_reads_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matched-reads table for the fault period: road, position, lap and direction."""
    workspace = Workspace(spark, data_dir)
    build_matched_reads(
        workspace.warehouse, workspace.spread_reads, workspace.roads, KNOWN_SWAP.period
    )
    return workspace.warehouse.matched_reads().read()


def side_of_street_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the faulty vehicle's reads across their roads, and return the corrected rows."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_reads()
    corrections.correct_side_of_street(workspace.warehouse, workspace.roads, KNOWN_SWAP)
    mirrored = (
        workspace.warehouse.reads()
        .read(audit=True)
        .where(F.col("mirrored_by").isNotNull())
    )
    matched = (
        workspace.warehouse.matched_reads()
        .read()
        .where(F.col("sk_d_vehicule") == SWAPPED_VEHICLE)
    )
    with_segment = mirrored.join(matched.select("sk_f_lect", "segment"), "sk_f_lect")
    return with_segment.selectExpr("sk_f_lect", "segment", *_POSITION)


def correction_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the correction in two periods, and return every read with the period that corrected it.

    The second period is interrupted before its commit and retried. The first is then rerun, which
    must be a no-op. Runs before the interruption share a road index; later runs rely only on
    persisted state.
    """
    workspace = Workspace(spark, data_dir)
    workspace.copy_reads()
    first_swap = SideSwap(
        SWAPPED_VEHICLE, Period.local(FAULT_BEGAN, FIRST_CORRECTION_ENDED)
    )
    second_swap = SideSwap(
        SWAPPED_VEHICLE, Period.local(FIRST_CORRECTION_ENDED, FAULT_ENDED)
    )
    index = RoadIndex.build(workspace.roads, ON_ROAD_M)
    corrections.correct_side_of_street(
        workspace.warehouse, workspace.roads, first_swap, index=index
    )
    corrections.stage_side_correction(
        workspace.warehouse, workspace.roads, second_swap, index=index
    )
    corrections.correct_side_of_street(
        workspace.warehouse, workspace.roads, second_swap
    )
    corrections.correct_side_of_street(workspace.warehouse, workspace.roads, first_swap)
    period_expr = f"CASE mirrored_by WHEN '{first_swap.label}' THEN 1 WHEN '{second_swap.label}' THEN 2 END"
    reads = workspace.warehouse.reads().read(audit=True)
    return reads.selectExpr("sk_f_lect", f"{period_expr} AS corrected_in", *_POSITION)


def reload_then_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the first vendor's reads and reapply the correction, as every reload requires.

    The first iteration creates the rows and matches that the second must overwrite and invalidate.
    """
    workspace = Workspace(spark, data_dir)
    for _ in range(2):
        ingest.reload(workspace.warehouse, workspace.feed("patrol_feed"))
        corrections.correct_side_of_street(
            workspace.warehouse, workspace.roads, KNOWN_SWAP
        )
    return workspace.loaded_reads().selectExpr(
        *FILE_ORDER,
        "sk_d_vehicule",
        "horodatage_lecture",
        "mirrored_by IS NOT NULL AS corrected",
        *_POSITION,
    )


def detected_swap_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and correct all left-right swaps in the data, and return the corrected reads."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_reads()
    index = RoadIndex.build(workspace.roads, ON_ROAD_M)
    swap_periods = patrols.find_swapped_side_periods(
        patrols.add_read_side(workspace.spread_reads, workspace.roads, index)
    )
    corrections.correct_detected_swaps(workspace.warehouse, index, swap_periods)
    mirrored = (
        workspace.warehouse.reads()
        .read(audit=True)
        .where(F.col("mirrored_by").isNotNull())
    )
    return mirrored.selectExpr("sk_f_lect", "sk_d_vehicule", *_POSITION)


def apply_position_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the manual position fixes, and return every read's position."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_reads()
    applied_fixes = corrections.apply_position_fixes(
        workspace.warehouse, workspace.table("position_fixes")
    )
    reads = workspace.warehouse.reads().read().join(applied_fixes, "sk_f_lect", "left")
    return reads.select("sk_f_lect", "fix_id", "longitude", "latitude")


def derive_segment_and_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill segments, and return every read's stored segment and side of the street."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_reads()
    sides = corrections.derive_segments(workspace.warehouse, workspace.roads)
    reads = workspace.warehouse.reads().read().join(sides, "sk_f_lect", "left")
    return reads.select("sk_f_lect", "no_troncon_derive", "side")


def derive_parking_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer parking spaces from the reads, and return every read's stored segment and space.

    Also includes the space's side of the street, its centre in metres along the road and the number
    of reads it was inferred from. These are null for reads not assigned to a space.
    """
    workspace = Workspace(spark, data_dir)
    workspace.copy_reads()
    corrections.derive_spaces(workspace.warehouse, workspace.roads)
    join_keys = ["no_troncon_derive", "no_place_derivee"]
    spaces = (
        workspace.warehouse.table("parking_spaces")
        .read()
        .selectExpr(
            "string(segment) AS no_troncon_derive",
            "space AS no_place_derivee",
            "side",
            "distance_sur_segment AS space_centre_m",
            "support AS space_reads",
        )
    )
    reads = workspace.warehouse.reads().read().select("sk_f_lect", *join_keys)
    return lookup_join(reads, spaces, join_keys, "left").select(
        "sk_f_lect", *spaces.columns
    )
