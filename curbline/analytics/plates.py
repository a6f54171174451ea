"""Reports about plates: repeat visits, misreads and suspected clones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.clock import seconds_between
from curbline.functions.fields import has_plate, is_infraction
from curbline.functions.points import distance, is_located
from curbline.functions.projection import located_on_plane
from curbline.operators.graphs import connected_components
from curbline.operators.joins import join_many_to_many, lookup_join
from curbline.operators.proximity import find_nearby_groups
from curbline.operators.road_match import reads_on_roads
from curbline.operators.sessions import is_session_start
from curbline.operators.timeline import Timeline, last_non_null, previous_non_null
from curbline.schemas import READ_ORDER
from curbline.scratch import checkpoint

_GRID_CELL_SIZE_M = 250


def visit_profiles(reads: DataFrame, roads: DataFrame) -> DataFrame:
    """Count each plate's days, nights and streets, and find the street it visits on most days."""
    is_night = F.expr("heure_lecture < 6 OR heure_lecture >= 22")
    visits = (
        reads_on_roads(reads.where(has_plate()), roads)
        .groupBy("plaque", "segment", "date_lecture")
        .agg(F.max(is_night).alias("at_night"))
    )
    by_street_or_day = visits.groupingSets(
        [["plaque", "segment"], ["plaque", "date_lecture"]],
        "plaque",
        "segment",
        "date_lecture",
    ).agg(F.count("*").alias("visits"), F.max("at_night").alias("at_night"))
    segment_sort_key = F.when(
        F.col("segment").isNotNull(),
        F.struct((-F.col("visits")).alias("fewer"), "segment"),
    )
    return by_street_or_day.groupBy("plaque").agg(
        F.min("date_lecture").alias("first_date"),
        F.max("date_lecture").alias("last_date"),
        F.count("date_lecture").alias("days_seen"),
        F.count(F.when(F.col("at_night"), F.col("date_lecture"))).alias("night_days"),
        F.count("segment").alias("segments"),
        F.min(segment_sort_key)["segment"].alias("usual_segment"),
        (-F.min(segment_sort_key)["fewer"]).alias("usual_days"),
    )


def repeat_offenders(reads: DataFrame, period_days: int = 30) -> DataFrame:
    """Return plates flagged on at least two days, with their peak rolling `period_days` window."""
    offence_days = (
        reads.where(is_infraction() & has_plate())
        .select("plaque", "date_lecture")
        .distinct()
    )
    # Window partitions stay small: a plate now has at most one row per calendar day.
    rolling_window = (
        Window.partitionBy("plaque")
        .orderBy(F.unix_date("date_lecture"))
        .rangeBetween(1 - period_days, 0)
    )
    return (
        offence_days.withColumn("in_period", F.count("*").over(rolling_window))
        .groupBy("plaque")
        .agg(
            F.count("*").alias("offence_days"),
            F.max("date_lecture").alias("last_offence"),
            F.max("in_period").alias("peak_days"),
            F.min_by(
                "date_lecture", F.struct(-F.col("in_period"), "date_lecture")
            ).alias("peak_end"),
        )
        .where("offence_days >= 2")
    )


def find_suspected_clones(
    reads: DataFrame, min_distance_m: float = 200, max_speed_mps: float = 50
) -> DataFrame:
    """Return reads too far from the plate's previous read to be reached at `max_speed_mps`."""
    current_read = F.struct(*READ_ORDER, "sk_d_vehicule", "x", "y")
    with_previous = (
        Timeline.of(reads.where(has_plate() & is_located()), ["plaque"], READ_ORDER)
        .map(located_on_plane)
        .scan(before=previous_non_null(current_read))
    )
    movements = with_previous.frame.select(
        "sk_f_lect",
        F.col("before.sk_f_lect").alias("previous_key"),
        "plaque",
        distance(F.col("before"), current_read).alias("distance_m"),
        seconds_between("before.horodatage_lecture", "horodatage_lecture").alias(
            "gap_seconds"
        ),
        (F.col("before.sk_d_vehicule") == F.col("sk_d_vehicule")).alias("same_vehicle"),
    )
    return movements.where(
        F.col("distance_m")
        > F.greatest(F.lit(min_distance_m), max_speed_mps * F.col("gap_seconds"))
    )


def sessionize_sightings(reads: DataFrame, gap_seconds: int = 10) -> DataFrame:
    """Sessionize reads by vehicle and plate into sightings, splitting on gaps over `gap_seconds`.

    Reads without a plate may be of different cars, so each remains a separate sighting.
    """
    read_time = F.col("horodatage_lecture")
    is_start = is_session_start("before", read_time, gap_seconds) | ~has_plate()
    sessionized = (
        Timeline.of(reads, ["sk_d_vehicule", "plaque"], READ_ORDER)
        .scan(before=previous_non_null(read_time))
        .scan(first_key=last_non_null(F.when(is_start, F.col("sk_f_lect"))))
    )
    first_key = F.col("first_key").alias("sk_f_lect")
    return sessionized.frame.groupBy(first_key, "sk_d_vehicule", "plaque").agg(
        F.min(read_time).alias("first_time"),
        F.max(read_time).alias("last_time"),
        F.count("*").alias("read_count"),
        F.max("ind_infraction").alias("ind_infraction"),
    )


def frequent_plates(reads: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return plates with at least `1 / support_denominator` of all reads. The counts are exact."""
    counts = reads.groupBy("plaque").agg(F.count("*").alias("estimated_reads"))
    with_total = counts.withColumn("total_reads", reads.agg(F.count("*")).scalar())
    return with_total.where(
        F.col("estimated_reads") * support_denominator >= F.col("total_reads")
    )


def find_misread_pairs(reads: DataFrame, radius_m: float = 5) -> DataFrame:
    """Find plate pairs at edit distance 1 that were read within `radius_m` on the same day."""
    plate_reads = reads.where(has_plate()).select(
        "date_lecture", "plaque", "longitude", "latitude"
    )
    projected = located_on_plane(plate_reads.distinct())
    # Replicate reads near a cell's upper edge into the next, so nearby reads always share a cell.
    for axis in "xy":
        first_cell, last_cell = (
            F.floor((F.col(axis) + offset) / _GRID_CELL_SIZE_M)
            for offset in (0, radius_m + 0.001)
        )
        projected = projected.withColumn(
            f"area_{axis}", F.explode(F.sequence(first_cell, last_cell))
        )
    group_key = F.struct("date_lecture", "area_x", "area_y", "plaque").alias("group")
    points = checkpoint(projected.select(group_key, "x", "y")).frame
    nearby_pairs = find_nearby_groups(
        points, _find_one_edit_pairs(points.select("group").distinct()), radius_m
    )
    return nearby_pairs.groupBy(
        F.expr("a.plaque AS plate_a"), F.expr("b.plaque AS plate_b")
    ).agg(
        F.count_distinct("a.date_lecture").alias("day_count"),
        F.min("a.date_lecture").alias("first_date"),
    )


def group_plate_variants(reads: DataFrame, radius_m: float = 5) -> DataFrame:
    """Map the plates in each connected component of `find_misread_pairs` to its most-read plate."""
    edges = find_misread_pairs(reads, radius_m).selectExpr(
        "plate_a AS a", "plate_b AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "plaque")
    read_counts = checkpoint(
        lookup_join(reads.select("plaque", "sk_f_lect"), components, ["plaque"])
        .groupBy("plaque", "component")
        .agg(F.count("*").alias("read_count"))
    ).frame
    groups = read_counts.groupBy("component").agg(
        F.min_by("plaque", F.struct(-F.col("read_count"), "plaque")).alias("canonical"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(read_counts, groups, ["component"]).select(
        "plaque", "read_count", "canonical", "group_size"
    )


def _find_one_edit_pairs(groups: DataFrame) -> DataFrame:
    """Find plate pairs (`a`, `b`) at edit distance 1 within the same day and grid cell.

    Uses symmetric deletion: such plates become equal after deleting at most one character from
    each. Joining on these deletion variants pairs only similarly spelled plates, regardless of
    how many others were read at the same location.
    """
    deletion_variant = "concat(left(g.plaque, cut), substring(g.plaque, cut + 2))"
    plate_groups = checkpoint(groups.toDF("g")).frame
    variants = plate_groups.selectExpr(
        "g", "explode(sequence(0, length(g.plaque))) AS cut"
    ).selectExpr(
        f"xxhash64(g.date_lecture, g.area_x, g.area_y, {deletion_variant}) AS form", "g"
    )
    # Most variants occur once. Count just the hashes first to exclude those from the self-join.
    duplicate_hashes = (
        variants.groupBy("form").count().where("count > 1").select("form")
    )
    candidates = checkpoint(
        lookup_join(variants, duplicate_hashes, ["form"], "left_semi")
    ).frame
    return (
        join_many_to_many(
            candidates.toDF("form", "a"), candidates.toDF("form", "b"), ["form"]
        )
        .where("a.date_lecture = b.date_lecture AND a.plaque < b.plaque")
        .where("levenshtein(a.plaque, b.plaque) = 1")
        .select("a", "b")
        .distinct()
    )
