"""Reports about patrols: shifts, coverage, simplified traces and left/right swaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.clock import local_date
from curbline.functions.fields import (
    count_distinct_plates,
    is_infraction,
    is_single_vehicle,
)
from curbline.functions.points import distance, is_located
from curbline.functions.projection import located_on_plane, with_plane_position
from curbline.operators import laps as lap_rules
from curbline.operators.joins import lookup_join
from curbline.operators.road_match import RoadIndex, reads_on_roads
from curbline.operators.roads import with_lengths
from curbline.operators.sessions import is_session_start
from curbline.operators.simplify import simplify
from curbline.operators.timeline import (
    Timeline,
    last_non_null,
    previous_non_null,
    remaining_max,
    row_number,
    running_min,
    running_sum,
)
from curbline.operators.traces import split_into_traces
from curbline.schemas import READ_ORDER
from curbline.scratch import checkpoint

SHIFT_GAP_SECONDS = 2 * 3600


def sessionize_shifts(
    reads: DataFrame, gap_seconds: int = SHIFT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each vehicle's reads into shifts, with read statistics and path length."""
    read_time = F.col("horodatage_lecture")
    current_fix = F.when(is_located(), F.struct(read_time, "x", "y"))
    is_start = is_session_start("time_before", read_time, gap_seconds)
    sessionized = (
        Timeline.of(reads.where(is_single_vehicle()), ["sk_d_vehicule"], READ_ORDER)
        .map(with_plane_position)
        .scan(
            time_before=previous_non_null(read_time),
            last_fix=previous_non_null(current_fix),
        )
        .scan(
            shift_no=running_sum(is_start.cast("int")),
            start_time=last_non_null(F.when(is_start, read_time)),
        )
    )
    step_m = F.when(
        F.col("last_fix.horodatage_lecture") >= F.col("start_time"),
        distance(F.col("last_fix"), current_fix),
    )
    return sessionized.frame.groupBy(
        "sk_d_vehicule", F.col("shift_no").cast("int"), "start_time"
    ).agg(
        F.max(read_time).alias("end_time"),
        F.count("*").alias("read_count"),
        F.count_if(is_infraction()).alias("infractions"),
        count_distinct_plates().alias("plates"),
        F.zeroifnull(F.sum(step_m)).alias("path_m"),
    )


def coverage(laps: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute how often each road is patrolled and its longest gap between visits."""
    by_day_or_vehicle = (
        laps.withColumn("day", local_date("horodatage_tour"))
        .groupingSets(
            [["segment", "day"], ["segment", "sk_d_vehicule"]],
            "segment",
            "day",
            "sk_d_vehicule",
        )
        .agg(F.count("*").alias("laps"), F.max("horodatage_tour").alias("last_visit"))
    )
    # Window partitions stay small: a road now has one row per calendar day and one per vehicle.
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("segment").orderBy("day"))
    )
    visits = (
        by_day_or_vehicle.withColumn("gap", gap_days)
        .groupBy("segment")
        .agg(
            F.sum(F.when(F.col("day").isNotNull(), F.col("laps"))).alias("laps"),
            F.count("sk_d_vehicule").alias("vehicles"),
            F.count("day").alias("days_visited"),
            F.max("last_visit").alias("last_visit"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    network = with_lengths(roads).select("segment", "arrondissement", "length_m")
    return network.join(visits, "segment", "left").fillna(
        0, ["laps", "vehicles", "days_visited"]
    )


def simplify_traces(reads: DataFrame, tolerance_m: float = 15) -> DataFrame:
    """Simplify each trace to within `tolerance_m`, numbering the retained reads by `vertex_no`."""
    points = located_on_plane(reads.where(is_single_vehicle())).select(
        "sk_d_vehicule", *READ_ORDER, "x", "y"
    )
    vertices = checkpoint(simplify(split_into_traces(checkpoint(points)), tolerance_m))
    numbered = Timeline.of(vertices, ["trace_id"], ["position"]).scan(
        vertex_no=row_number(), last_position=remaining_max(F.col("position"))
    )
    return numbered.frame.selectExpr(
        "sk_f_lect",
        "trace_id",
        "int(vertex_no) AS vertex_no",
        "last_position + 1 AS trace_reads",
    )


def add_read_side(
    reads: DataFrame, roads: DataFrame, index: RoadIndex | None = None
) -> DataFrame:
    """Return reads on two-way streets with `hand`: 1 if right of the travel direction, -1 if left.

    Patrols mostly read their right side on these streets, so many left reads suggest swapped sides.
    Pass an existing road `index` to avoid rebuilding it.
    """
    two_way = roads.where("sens_cir = 0").select("segment")
    matched = reads_on_roads(
        reads.where("sk_d_vehicule IS NOT NULL"), index or roads
    ).select(
        *lap_rules.VEHICLE_SEGMENT_KEY,
        *READ_ORDER,
        "date_lecture",
        "distance_sur_segment",
        "side"
    )
    with_direction = lap_rules.with_directions(
        lookup_join(matched, two_way, ["segment"], "left_semi")
    )
    return with_direction.selectExpr(
        "sk_d_vehicule", *READ_ORDER, "date_lecture", "side * direction AS hand"
    ).where("hand != 0")


def flag_swapped_side_months(read_sides: DataFrame, min_reads: int = 20) -> DataFrame:
    """Flag vehicle-months in which over two thirds of the `add_read_side` reads are on the left."""
    month = F.trunc("date_lecture", "month").alias("month_start")
    monthly_counts = read_sides.groupBy("sk_d_vehicule", month).agg(
        F.count_if(F.col("hand") == 1).alias("right_reads"),
        F.count_if(F.col("hand") == -1).alias("left_reads"),
    )
    left_reads = F.col("left_reads")
    right_reads = F.col("right_reads")
    return monthly_counts.withColumns(
        {
            "left_share": left_reads / (left_reads + right_reads),
            "suspect": (left_reads + right_reads >= min_reads)
            & (left_reads > 2 * right_reads),
        }
    )


def find_swapped_side_periods(read_sides: DataFrame, min_score: int = 20) -> DataFrame:
    """Find each vehicle's run of `add_read_side` reads with the largest excess of left over right.

    This is a maximum subarray search: the best run ending at a read starts at the most recent
    minimum of the prefix sum.
    """
    score = -F.col("hand")
    start_candidate = F.struct(
        (F.col("total") - score).alias("total"),
        (-F.col("number")).alias("recency"),
        *READ_ORDER
    )
    runs = (
        Timeline.of(
            checkpoint(read_sides.drop("date_lecture")), ["sk_d_vehicule"], READ_ORDER
        )
        .scan(number=row_number(), total=running_sum(score))
        .scan(start=running_min(start_candidate))
        .frame.selectExpr(
            "sk_d_vehicule",
            "number",
            """struct(
                start.sk_f_lect AS first_key,
                sk_f_lect AS last_key,
                start.horodatage_lecture AS start_time,
                horodatage_lecture AS end_time,
                number + start.recency + 1 AS read_count,
                total - start.total AS score
            ) AS run""",
        )
    )
    best_run = F.max_by("run", F.struct("run.score", -F.col("number"))).alias("run")
    return (
        runs.where(F.col("run.score") >= min_score)
        .groupBy("sk_d_vehicule")
        .agg(best_run)
        .select("sk_d_vehicule", "run.*")
    )
