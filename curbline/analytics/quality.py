"""Data quality checks for the source feeds, the fact table and the vehicle equipment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.fields import (
    evaluate_once,
    has_plate,
    is_single_vehicle,
    vehicle_id,
)
from curbline.functions.points import distance, has_fix, is_located
from curbline.functions.projection import located_on_plane
from curbline.operators.road_match import ON_ROAD_M, SEARCH_RADIUS_M, reads_on_roads
from curbline.operators.timeline import Timeline, next_non_null, previous_non_null
from curbline.schemas import READ_ORDER
from curbline.scratch import checkpoint


def high_water_marks(reads: DataFrame) -> DataFrame:
    """Return each vehicle's latest read and its lag behind the vendor's high-water mark."""
    latest_reads = (
        reads.groupBy("techno", "sk_d_vehicule")
        .agg(F.max(F.struct(*READ_ORDER)).alias("read"))
        .selectExpr(
            "techno",
            "sk_d_vehicule",
            "read.sk_f_lect",
            "read.horodatage_lecture AS last_time",
        )
    )
    # The window partitions are small: after aggregation, each vendor has one row per vehicle.
    with_vendor_mark = latest_reads.withColumn(
        "vendor_mark", F.max("last_time").over(Window.partitionBy("techno"))
    )
    return with_vendor_mark.withColumns(
        {
            "vendor_mark_local": clock.local_timestamp("vendor_mark"),
            "lag_seconds": clock.whole_units_between("last_time", "vendor_mark"),
        }
    )


def clock_errors(records: DataFrame) -> DataFrame:
    """Report each patrol unit's local clock skew against its UTC time, in minutes, with time ranges."""
    parsed = evaluate_once(
        records,
        utc=clock.parse_time(F.col("timestamp_utc")),
        local=clock.parse_time(F.col("timestamp_local")),
    )
    error_minutes = clock.whole_units_between(
        clock.to_wall_clock("utc"), "local", unit_seconds=60
    )
    return (
        parsed.where("utc IS NOT NULL AND local IS NOT NULL")
        .groupBy(
            vehicle_id(F.col("patroller_id")).alias("sk_d_vehicule"),
            error_minutes.alias("error_minutes"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.min("utc").alias("first_time"),
            F.max("utc").alias("last_time"),
        )
    )


def daily_quality(reads: DataFrame) -> DataFrame:
    """Count missing GPS fixes, missing plates, duplicates and stale columns per vehicle and local day."""
    local_date = clock.local_date("horodatage_lecture")
    calendar_mismatch = (F.col("date_lecture") != local_date) | (
        F.col("heure_lecture") != clock.local_hour("horodatage_lecture")
    )
    point_matches_sql = (
        "abs(geom_point.x - longitude) <= 1e-9 AND abs(geom_point.y - latitude) <= 1e-9"
    )
    point_mismatch = F.expr(f"({point_matches_sql}) IS NOT TRUE")
    duplicate_groups = reads.groupBy(
        "sk_d_vehicule",
        "techno",
        "horodatage_lecture",
        "plaque",
        "latitude",
        "longitude",
    ).agg(
        F.count("*").alias("copies"),
        F.count_if(calendar_mismatch).alias("wrong_calendar"),
        F.count_if(point_mismatch).alias("wrong_point"),
    )
    return duplicate_groups.groupBy(
        "sk_d_vehicule", local_date.alias("local_date")
    ).agg(
        F.sum("copies").alias("read_count"),
        F.sum(F.when(has_fix(), 0).otherwise(F.col("copies"))).alias("no_fix"),
        F.sum(F.when(has_plate(), 0).otherwise(F.col("copies"))).alias("no_plate"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum("wrong_calendar").alias("wrong_calendar"),
        F.sum("wrong_point").alias("wrong_point"),
    )


def detect_position_jumps(
    reads: DataFrame, tolerance_m: float = 100, max_speed_mps: float = 40
) -> DataFrame:
    """Detect isolated position outliers, where a vehicle's trace jumps away and back.

    A step is implausible if it exceeds `tolerance_m` plus the distance covered at `max_speed_mps`.
    """

    def is_implausible(start: Column, end: Column) -> Column:
        elapsed_seconds = clock.seconds_between(
            start["horodatage_lecture"], end["horodatage_lecture"]
        )
        return distance(start, end) > tolerance_m + max_speed_mps * elapsed_seconds

    current_read = F.struct("horodatage_lecture", "x", "y")
    prev_read = F.col("before")
    next_read = F.col("after")
    located_reads = reads.where(is_single_vehicle() & is_located())
    with_neighbours = (
        Timeline.of(located_reads, ["sk_d_vehicule"], READ_ORDER)
        .map(located_on_plane)
        .scan(before=previous_non_null(current_read), after=next_non_null(current_read))
    )
    is_jump = (
        is_implausible(prev_read, current_read)
        & is_implausible(current_read, next_read)
        & ~is_implausible(prev_read, next_read)
    )
    return with_neighbours.frame.where(is_jump).select(
        "sk_f_lect",
        "sk_d_vehicule",
        distance(prev_read, current_read).alias("from_previous_m"),
        distance(current_read, next_read).alias("to_next_m"),
    )


def interpolate_missing_positions(
    reads: DataFrame, max_gap_seconds: int = 120
) -> DataFrame:
    """Linearly interpolate each missing GPS fix from the previous and next located reads."""
    known_position = F.when(
        is_located(), F.struct(*READ_ORDER, "longitude", "latitude")
    )
    eligible_reads = reads.where(~has_fix() | (is_located() & is_single_vehicle()))
    with_neighbours = Timeline.of(eligible_reads, ["sk_d_vehicule"], READ_ORDER).scan(
        before=previous_non_null(known_position), after=next_non_null(known_position)
    )
    gap_seconds = clock.seconds_between(
        "before.horodatage_lecture", "after.horodatage_lecture"
    )
    elapsed_seconds = clock.seconds_between(
        "before.horodatage_lecture", "horodatage_lecture"
    )
    fraction = F.zeroifnull(F.try_divide(elapsed_seconds, gap_seconds))
    output_columns = {
        "previous_key": F.col("before.sk_f_lect"),
        "next_key": F.col("after.sk_f_lect"),
    }
    for axis in ("longitude", "latitude"):
        start, end = (
            F.col(f"{neighbour}.{axis}").cast("double")
            for neighbour in ("before", "after")
        )
        output_columns[axis] = start + (end - start) * fraction
    return with_neighbours.frame.where(~has_fix()).select(
        "sk_f_lect",
        *(
            F.when(gap_seconds <= max_gap_seconds, value).alias(name)
            for name, value in output_columns.items()
        ),
    )


def find_outlier_matches(
    reads: DataFrame, roads: DataFrame, max_gap_seconds: int = 30
) -> DataFrame:
    """Find reads whose matched segment differs from both the vehicle's previous and next reads."""
    matched = reads_on_roads(reads.where(is_single_vehicle()), roads)
    timeline = Timeline.of(
        checkpoint(matched.select("sk_d_vehicule", *READ_ORDER, "segment")),
        ["sk_d_vehicule"],
        READ_ORDER,
    )
    current_read = F.struct("horodatage_lecture", "segment")
    outliers = timeline.scan(
        before=previous_non_null(current_read), after=next_non_null(current_read)
    ).frame
    for neighbour in ("before", "after"):
        gap_seconds = F.abs(
            clock.seconds_between(
                f"{neighbour}.horodatage_lecture", "horodatage_lecture"
            )
        )
        outliers = outliers.where(
            (gap_seconds <= max_gap_seconds)
            & (F.col(f"{neighbour}.segment") != F.col("segment"))
        )
    return outliers.selectExpr(
        "sk_f_lect",
        "sk_d_vehicule",
        "segment",
        "before.segment AS previous_segment",
        "after.segment AS next_segment",
        "if(before.segment = after.segment, before.segment, NULL) AS likely_segment",
    )


def offset_quantiles(reads: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute approximate quantiles of read-to-road distance per vehicle, within 0.01% rank error."""
    offset_stats = (
        reads_on_roads(reads, roads, SEARCH_RADIUS_M)
        .groupBy("sk_d_vehicule")
        .agg(
            F.count("*").alias("read_count"),
            F.count_if(F.col("offset_m") > ON_ROAD_M).alias("beyond_cut"),
            F.percentile_approx("offset_m", [0.5, 0.9, 0.99], accuracy=10_000).alias(
                "q"
            ),
        )
    )
    return offset_stats.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def inspection_sample(
    reads: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of reads with a GPS fix, stratified by vehicle and month.

    The reads with the lowest key hashes are selected. Spark applies that limit in every task before
    the shuffle, so a large stratum costs no more than a small one.
    """
    stratum_keys = ["sk_d_vehicule", "month_start"]
    eligible_reads = reads.where(has_fix()).withColumn(
        "month_start", F.trunc("date_lecture", "month")
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64("sk_f_lect", F.lit(seed)), "sk_f_lect"
    )
    sampled_reads = eligible_reads.withColumn(
        "draw_no", F.row_number().over(sample_window)
    ).where(F.col("draw_no") <= sample_size)
    stratum_counts = eligible_reads.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_reads")
    )
    return sampled_reads.join(stratum_counts, stratum_keys).select(
        *stratum_keys, "draw_no", "stratum_reads", "sk_f_lect", "latitude", "longitude"
    )
