"""Reports about parking: occupancy, turnover, stays and infractions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline import tuning
from curbline.functions import clock
from curbline.functions.fields import count_distinct_plates, has_plate, is_infraction
from curbline.functions.projection import located_on_plane
from curbline.operators.density import cluster_by_density
from curbline.operators.joins import lookup_join
from curbline.operators.laps import VEHICLE_SEGMENT_KEY, number_laps
from curbline.operators.road_match import reads_on_roads
from curbline.operators.sessions import (
    aggregate_into_spans,
    group_spans_by_session,
    is_session_start,
)
from curbline.operators.timeline import Timeline, previous_non_null, row_number
from curbline.schemas import READ_ORDER
from curbline.scratch import checkpoint

# A car that is not seen for longer than this may have left and come back.
STAY_GAP_SECONDS = 3 * 3600


def lap_occupancy(laps: DataFrame, roads: DataFrame) -> DataFrame:
    """Return laps on streets with parking, adding `nb_places` and plates per space."""
    capacities = roads.where("nb_places > 0").select("segment", "nb_places")
    with_capacity = lookup_join(
        laps, capacities, ["segment"], spread_by=["sk_d_vehicule", "tour"]
    )
    return with_capacity.withColumn("occupancy", F.col("plates") / F.col("nb_places"))


def hourly_occupancy(laps: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute each street's mean and peak occupancy by local hour, for weekdays and weekends."""
    weekend = clock.is_weekend(clock.local_date("horodatage_tour")).alias("weekend")
    hour = clock.local_hour("horodatage_tour").alias("local_hour")
    return (
        lap_occupancy(laps, roads)
        .groupBy("segment", weekend, hour)
        .agg(
            F.count("*").alias("laps"),
            F.avg("occupancy").alias("mean_occupancy"),
            F.max("occupancy").alias("peak_occupancy"),
        )
    )


def curb_turnover(
    reads: DataFrame, roads: DataFrame, gap_seconds: int = STAY_GAP_SECONDS
) -> DataFrame:
    """Count the cars that stayed, arrived and departed for each lap along one side of a street.

    Each lap is compared with the previous lap on that side, by any vehicle, provided that it
    started at most `gap_seconds` earlier.
    """
    curb_keys = ["segment", "side"]
    lap_keys = [*VEHICLE_SEGMENT_KEY, "side", "tour"]
    matched = (
        reads_on_roads(reads, roads)
        .where("side != 0")
        .select(*VEHICLE_SEGMENT_KEY, "side", *READ_ORDER, "plaque")
    )
    lap_plates = checkpoint(
        number_laps(matched, by=[*VEHICLE_SEGMENT_KEY, "side"])
        .groupBy(*lap_keys, "plaque")
        .agg(F.min("horodatage_lecture").alias("first_time"))
    ).frame
    laps = lap_plates.groupBy(*lap_keys).agg(
        F.min("first_time").alias("horodatage_tour"),
        F.count_if(has_plate()).alias("cars"),
    )
    numbered_laps = checkpoint(
        Timeline.of(checkpoint(laps), curb_keys, ["horodatage_tour", "sk_d_vehicule"])
        .scan(
            turn=row_number(),
            before=previous_non_null(F.struct("horodatage_tour", "cars")),
        )
        .frame
    )
    # Emit each plate for its own lap and the next; a plate that appears twice in a lap has stayed.
    stayed_counts = (
        lookup_join(lap_plates.where(has_plate()), numbered_laps, lap_keys)
        .selectExpr(*curb_keys, "plaque", "explode(array(turn, turn + 1)) AS turn")
        .groupBy(*curb_keys, "turn", "plaque")
        .agg(F.count("*").alias("laps"))
        .where("laps = 2")
        .groupBy(*curb_keys, "turn")
        .agg(F.count("*").alias("stayed"))
    )
    is_comparable = ~is_session_start(
        "before.horodatage_tour", "horodatage_tour", gap_seconds
    )
    turnover = numbered_laps.frame.join(
        stayed_counts, [*curb_keys, "turn"], "left"
    ).withColumn("stayed", F.when(is_comparable, F.zeroifnull("stayed")))
    return turnover.selectExpr(
        *curb_keys,
        "sk_d_vehicule",
        "horodatage_tour",
        "cars",
        "stayed",
        "cars - stayed AS arrived",
        "before.cars - stayed AS departed",
    )


def sessionize_stays(
    reads: DataFrame, roads: DataFrame, gap_seconds: int = STAY_GAP_SECONDS
) -> DataFrame:
    """Sessionize reads by plate and street into stays, each with its observed duration."""
    keys = ["plaque", "segment"]
    spans = aggregate_into_spans(
        reads_on_roads(reads.where(has_plate()), roads),
        keys,
        "horodatage_lecture",
        gap_seconds,
        F.count("*").alias("reads"),
        F.max(is_infraction()).alias("flagged"),
    )
    return group_spans_by_session(spans, keys, gap_seconds).agg(
        F.max("end_time").alias("end_time"),
        clock.whole_units_between("start_time", F.max("end_time")).alias(
            "duration_seconds"
        ),
        F.sum("reads").alias("read_count"),
        F.max("flagged").alias("flagged"),
    )


def detect_overstays(
    stays: DataFrame, limits: DataFrame, roads: DataFrame
) -> DataFrame:
    """Compare the stays from `sessionize_stays` with each street's `limit_minutes`."""
    histogram = stays.groupBy("segment", "duration_seconds").agg(
        F.count("*").alias("stays"), F.count_if(~F.col("flagged")).alias("unflagged")
    )
    # Compute the exact median from the histogram, which has one row per distinct whole second.
    segment_window = Window.partitionBy("segment")
    nonzero_stays = F.when(F.col("duration_seconds") > 0, F.col("stays"))
    cumulative = (
        limits.join(roads, "segment", "left_semi")
        .join(histogram, "segment", "left")
        .withColumns(
            {
                "so_far": F.sum(nonzero_stays).over(
                    segment_window.orderBy("duration_seconds")
                ),
                "total": F.sum(nonzero_stays).over(segment_window),
            }
        )
    )
    overstay_filter = "FILTER (WHERE duration_seconds > 60L * limit_minutes)"
    lower_median, upper_median = (
        f"min(duration_seconds) FILTER (WHERE 2 * so_far {op} total)"
        for op in (">=", ">")
    )
    return cumulative.groupBy("segment", "limit_minutes").agg(
        F.expr("zeroifnull(sum(stays)) AS stays"),
        F.expr(f"coalesce(sum(stays) {overstay_filter}, 0) AS overstays"),
        F.expr(f"coalesce(sum(unflagged) {overstay_filter}, 0) AS unflagged_overstays"),
        F.expr(f"({lower_median} + {upper_median}) / 2 AS median_seconds"),
    )


def infraction_rollup(reads: DataFrame, roads: DataFrame) -> DataFrame:
    """Count reads, plates and infractions by district and month, by district, and overall.

    `depth` is the number of grouping columns; rolled-up columns contain `*`.
    """
    matched = reads_on_roads(reads, roads).select(
        "sk_f_lect", "segment", "date_lecture", "plaque", "ind_infraction"
    )
    with_district = lookup_join(
        matched,
        roads.selectExpr("segment", "coalesce(arrondissement, '') AS district"),
        ["segment"],
    )
    # Distinct plates and the worst street are not additive, so keep detail rows for both.
    detail_keys = ["segment", "plaque"]
    month_keys = ["district", "month"]
    counts = {
        "read_count": F.count("*"),
        "infractions": F.count_if(is_infraction()),
        "checked": F.count("ind_infraction"),
    }
    monthly = (
        with_district.withColumn("month", F.trunc("date_lecture", "month"))
        .groupingSets(
            [[*month_keys, column] for column in detail_keys], *month_keys, *detail_keys
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    group_keys = ["depth", "district", "period"]
    rollup_levels = (
        "stack(3, 2, district, left(string(month), 7), 1, district, '*', 0, '*', '*')"
    )
    rolled_up = (
        monthly.selectExpr(
            f"{rollup_levels} AS (depth, district, period)", *detail_keys, *counts
        )
        .groupBy(*group_keys, *detail_keys)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    is_segment_row = F.col("segment").isNotNull()
    totals = {name: F.sum(F.when(is_segment_row, F.col(name))) for name in counts}
    segment_sort_key = F.when(
        is_segment_row & (F.col("infractions") > 0),
        F.struct(-F.col("infractions"), "segment"),
    )
    return rolled_up.groupBy(*group_keys).agg(
        totals["read_count"].alias("read_count"),
        F.count_if(has_plate()).alias("plates"),
        totals["infractions"].alias("infractions"),
        F.try_divide(totals["infractions"], totals["checked"]).alias("infraction_rate"),
        F.min(segment_sort_key)["segment"].alias("worst_segment"),
    )


def density_grid(
    reads: DataFrame, cell_sizes_m: Sequence[int] = (50, 250, 1000)
) -> DataFrame:
    """Aggregate geolocated reads into square grid cells of each size.

    A task holds every plate and day of its cells in memory, so the reads are first
    range-partitioned by location into balanced partitions whose number scales with the row count.
    """
    num_partitions = tuning.compute_task_count(reads.sparkSession, reads.count())
    partitioned = reads.repartitionByRange(
        num_partitions, F.round("latitude", 2), "longitude", "sk_f_lect"
    )
    cells = located_on_plane(partitioned).withColumn(
        "cell_m", F.explode(F.lit(list(cell_sizes_m)))
    )
    cell_indexes = (F.expr(f"floor({axis} / cell_m) AS cell_{axis}") for axis in "xy")
    return cells.groupBy("cell_m", *cell_indexes).agg(
        F.count("*").alias("read_count"),
        F.count_if(is_infraction()).alias("infractions"),
        count_distinct_plates().alias("plates"),
        F.count_distinct("date_lecture").alias("days_seen"),
    )


def infraction_hotspots(
    reads: DataFrame, radius_m: float = 15, min_reads: int = 5
) -> DataFrame:
    """Cluster geolocated infractions by density, returning each point's kind and hotspot."""
    infractions = located_on_plane(reads.where(is_infraction()))
    return cluster_by_density(
        infractions, "sk_f_lect", radius_m, min_reads
    ).withColumnRenamed("cluster", "hotspot")
