"""Laps: a vehicle's uninterrupted passes along a road segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.fields import count_distinct_plates
from curbline.operators.joins import lookup_join
from curbline.operators.road_match import reads_on_roads
from curbline.operators.sessions import number_sessions, with_session_delta
from curbline.operators.timeline import Timeline, number_rows
from curbline.schemas import READ_ORDER
from curbline.scratch import Measured, checkpoint

LAP_GAP_SECONDS = 120
STANDSTILL_M = 0.001

VEHICLE_SEGMENT_KEY = ("sk_d_vehicule", "segment")
LAP_KEY = (*VEHICLE_SEGMENT_KEY, "tour")


def number_laps(
    matched_reads: DataFrame | Measured,
    by: Sequence[str] = VEHICLE_SEGMENT_KEY,
    gap_seconds: int = LAP_GAP_SECONDS,
) -> DataFrame:
    """Add `tour`, the 1-based lap number within each `by` group, to road-matched reads."""
    measured = (
        matched_reads
        if isinstance(matched_reads, Measured)
        else checkpoint(matched_reads)
    )
    return number_sessions(Timeline.of(measured, by, READ_ORDER), "tour", gap_seconds)


def with_directions(
    matched_reads: DataFrame, gap_seconds: int = LAP_GAP_SECONDS
) -> DataFrame:
    """Add the lap's `direction` to road-matched reads, in the shuffle that sessionizes them."""
    timeline = Timeline.of(checkpoint(matched_reads), VEHICLE_SEGMENT_KEY, READ_ORDER)
    with_displacement = with_session_delta(
        timeline, "_advance", F.col("distance_sur_segment"), gap_seconds
    )
    return with_displacement.withColumn(
        "direction", _travel_direction(F.col("_advance"))
    ).drop("_advance")


def summarize_laps(lap_reads: DataFrame, count_plates: bool = True) -> DataFrame:
    """Aggregate `number_laps` output to one row per lap, with its times, counts and direction.

    `direction` is 1 for a net forward displacement along the road, -1 for backward, otherwise 0.
    """
    displacement = F.max_by("distance_sur_segment", "place") - F.min_by(
        "distance_sur_segment", "place"
    )
    return lap_reads.groupBy(*LAP_KEY).agg(
        F.min("horodatage_lecture").alias("horodatage_tour"),
        F.max("horodatage_lecture").alias("end_time"),
        F.count("*").alias("read_count"),
        *([count_distinct_plates().alias("plates")] if count_plates else []),
        _travel_direction(displacement).alias("direction"),
    )


def build_laps(
    reads: DataFrame, roads: DataFrame, gap_seconds: int = LAP_GAP_SECONDS
) -> DataFrame:
    """Match reads to roads and return one summary row per lap."""
    matched_reads = reads_on_roads(reads, roads).select(
        *VEHICLE_SEGMENT_KEY, *READ_ORDER, "plaque", "distance_sur_segment"
    )
    return summarize_laps(number_laps(matched_reads, gap_seconds=gap_seconds))


def with_lap_ids(summaries: DataFrame) -> DataFrame:
    """Add `id_tour`, a consecutive lap id ordered by start time, vehicle and segment."""
    return number_rows(
        checkpoint(summaries), "id_tour", ["horodatage_tour", *VEHICLE_SEGMENT_KEY]
    )


def with_lap_columns(
    lap_reads: DataFrame, summaries: DataFrame | Measured, *columns: str
) -> DataFrame:
    """Join `columns` from each lap's summary onto its reads."""
    lookup_cols = [*LAP_KEY, *columns]
    measured = (
        summaries
        if isinstance(summaries, Measured)
        else checkpoint(summaries.select(lookup_cols))
    )
    lookup = measured.narrow(measured.frame.select(lookup_cols))
    return lookup_join(lap_reads, lookup, LAP_KEY, spread_by=["sk_f_lect"])


def _travel_direction(displacement: Column) -> Column:
    return F.when(
        F.abs(displacement) > STANDSTILL_M, F.signum(displacement).cast("int")
    ).otherwise(0)
