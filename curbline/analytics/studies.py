"""Per-study analytics: reads, coverage areas, plates and plate origins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.fields import has_plate
from curbline.functions.points import has_fix
from curbline.operators.coverage import (
    BY_PROJECT,
    StudyCalendar,
    join_covering_requests,
)
from curbline.operators.hull import compute_convex_hulls
from curbline.operators.joins import lookup_join
from curbline.operators.polygons import parse_boundary_edges, join_reads_to_zones
from curbline.operators.road_match import reads_on_roads
from curbline.operators.timeline import number_rows
from curbline.schemas import ORIGIN_COLUMNS
from curbline.scratch import checkpoint

# Each daily HyperLogLog sketch has 2**14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_PRECISION = 14

_PROJECT_PLATE_KEY = ["id_projet", "plaque"]


def study_reads(reads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's reads in the analysts' schema, numbered chronologically by `read_no`."""
    renamed = reads.selectExpr(
        "date_lecture",
        "sk_f_lect AS id_point",
        "sk_d_vehicule AS uuid",
        "horodatage_lecture AS time",
        "latitude AS lat",
        "longitude AS lng",
        "plaque",
        "ind_infraction AS is_infraction",
    )
    request_reads = join_covering_requests(renamed, requests).selectExpr(
        "request_id", "id_projet AS id_collecte", *renamed.columns[1:]
    )
    return number_rows(
        request_reads, "read_no", order=["time", "uuid", "id_point"], by=["request_id"]
    )


def study_areas(reads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the convex hull vertices of each request's reads that have a GPS fix."""
    points = reads.where(has_fix()).select(
        "date_lecture", "sk_f_lect", "longitude", "latitude"
    )
    return compute_convex_hulls(join_covering_requests(points, requests), "request_id")


def request_summary(
    reads: DataFrame,
    requests: DataFrame,
    new_registrations: DataFrame,
    previous_max_key: int,
) -> DataFrame:
    """Count the reads and plates each request covers, and how many of each are new.

    Reads with a key above `previous_max_key` are new. `new_registrations` holds the new registry rows.
    """
    request_reads = join_covering_requests(
        reads.select("date_lecture", "sk_f_lect", "plaque"), requests
    )
    read_stats = request_reads.groupBy("request_id").agg(
        F.count("*").alias("covered_reads"),
        F.count_if(F.col("sk_f_lect") > previous_max_key).alias("fresh_reads"),
        F.count_distinct("plaque").alias("plates"),
    )
    new_plate_counts = new_registrations.groupBy("request_id").agg(
        F.count("*").alias("new_plates")
    )
    all_requests = requests.select("request_id", "id_projet")
    return (
        all_requests.join(read_stats, "request_id", "left")
        .join(new_plate_counts, "request_id", "left")
        .fillna(0)
    )


def validate_collection_ranges(reads: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate each collection date range and count how many of its days have reads."""
    overlaps_sql = """exists(
        transform(dates_collecte, (other, i) -> i != place AND other.date_from <= other.date_to
            AND other.date_from <= entry.date_to AND entry.date_from <= other.date_to),
        shares_a_date -> shares_a_date)"""
    status_sql = f"""CASE
        WHEN entry.date_from IS NULL OR entry.date_to IS NULL THEN 'incomplete'
        WHEN entry.date_from > entry.date_to THEN 'backwards'
        WHEN {overlaps_sql} THEN 'overlapping'
        ELSE 'ok' END"""
    ranges = requests.selectExpr(
        "*", "posexplode(dates_collecte) AS (place, entry)"
    ).selectExpr(
        "request_id",
        "place + 1 AS range_no",
        f"{status_sql} AS status",
        "greatest(date_diff(entry.date_to, entry.date_from) + 1L, 0L) AS day_count",
        "array(entry) AS dates_collecte",
    )
    range_keys = ["request_id", "range_no"]
    daily_counts = reads.groupBy("date_lecture").agg(F.count("*").alias("reads"))
    range_counts = (
        join_covering_requests(daily_counts, ranges, by=range_keys)
        .groupBy(*range_keys)
        .agg(F.count("*").alias("days_with_reads"), F.sum("reads").alias("read_count"))
    )
    return (
        ranges.drop("dates_collecte").join(range_counts, range_keys, "left").fillna(0)
    )


def find_duplicate_registrations(registry: DataFrame) -> DataFrame:
    """Find plates registered more than once for a project, and flag conflicting lookup results."""
    has_conflict_sql = " OR ".join(
        f"(min({c}) != max({c})) IS TRUE" for c in ORIGIN_COLUMNS
    )
    return (
        registry.groupBy(*_PROJECT_PLATE_KEY)
        .agg(
            F.count("*").alias("registrations"),
            F.min("id_plaque").alias("first_id"),
            F.max("id_plaque").alias("last_id"),
            F.expr(has_conflict_sql).alias("conflicting"),
        )
        .where("registrations > 1")
    )


def get_earliest_registrations(registry: DataFrame) -> DataFrame:
    """Deduplicate the registry to the earliest row per project and plate, dropping missing plates."""
    registration = F.struct("id_plaque", *ORIGIN_COLUMNS)
    earliest = (
        registry.where(has_plate())
        .groupBy(*_PROJECT_PLATE_KEY)
        .agg(F.min(registration).alias("row"))
    )
    return earliest.select(*_PROJECT_PLATE_KEY, "row.*")


def origin_breakdown(
    reads: DataFrame, requests: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count each request's plates by lookup status and, for valid plates, by municipality."""
    request_plates = (
        join_covering_requests(
            reads.where(has_plate()).select("date_lecture", "sk_f_lect", "plaque"),
            requests,
        )
        .groupBy("request_id", *_PROJECT_PLATE_KEY)
        .agg(F.count("*").alias("reads"))
    )
    status_sql = """CASE
        WHEN id_plaque IS NULL THEN 'unregistered'
        WHEN plaque_est_valide THEN 'valid'
        WHEN NOT plaque_est_valide THEN 'invalid'
        ELSE 'pending' END AS status"""
    municipality_sql = (
        "coalesce(if(plaque_est_valide, municipalite, NULL), '') AS municipalite"
    )
    breakdown = (
        request_plates.join(
            get_earliest_registrations(registry), _PROJECT_PLATE_KEY, "left"
        )
        .groupBy("request_id", F.expr(status_sql), F.expr(municipality_sql))
        .agg(F.count("*").alias("plates"), F.sum("reads").alias("read_count"))
    )
    # The window partitions are small: after aggregation, each request has one row per municipality.
    return breakdown.selectExpr(
        "*", "plates / sum(plates) OVER (PARTITION BY request_id) AS share"
    )


def origin_district_matrix(
    reads: DataFrame, requests: DataFrame, registry: DataFrame, roads: DataFrame
) -> DataFrame:
    """Count each project's cars by home postal area and the district they parked in."""
    districts = roads.where(F.col("arrondissement").isNotNull()).select(
        "segment", "arrondissement"
    )
    covered_reads = join_covering_requests(reads.where(has_plate()), requests, by=[])
    matched_reads = reads_on_roads(covered_reads, roads).select(
        "sk_f_lect", "segment", "plaque", "date_lecture"
    )
    visits = (
        join_covering_requests(
            lookup_join(matched_reads, districts, ["segment"]), requests, BY_PROJECT
        )
        .groupBy(*_PROJECT_PLATE_KEY, "arrondissement")
        .agg(F.count_distinct("date_lecture").alias("days"))
    )
    plate_origins = get_earliest_registrations(registry).where(
        "plaque_est_valide AND rta IS NOT NULL"
    )
    return (
        visits.join(plate_origins, _PROJECT_PLATE_KEY)
        .groupBy("id_projet", "rta", "arrondissement")
        .agg(F.count("*").alias("plates"), F.sum("days").alias("plate_days"))
    )


def count_shared_plates(reads: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the plates shared by each pair of requests.

    Plates are first aggregated by the set of requests they appear in, so pairs are generated once
    per set instead of once per plate. Requests are created manually, which keeps the sets small.
    """
    request_reads = join_covering_requests(
        reads.where(has_plate()).select("date_lecture", "sk_f_lect", "plaque"), requests
    )
    request_sets = (
        request_reads.groupBy("plaque")
        .agg(F.sort_array(F.collect_set("request_id")).alias("seen_in"))
        .groupBy("seen_in")
        .agg(F.count("*").alias("plates"))
    )
    # Add the set of all requests with a zero count so that pairs with no shared plates are included.
    all_requests = requests.agg(F.sort_array(F.collect_list("request_id")), F.lit(0))
    pair_counts = checkpoint(
        request_sets.union(all_requests)
        .selectExpr("*", "posexplode(seen_in) AS (place, request_a)")
        .selectExpr(
            "plates",
            "request_a",
            "explode(slice(seen_in, place + 1, size(seen_in))) AS request_b",
        )
        .groupBy("request_a", "request_b")
        .agg(F.sum("plates").alias("shared"))
    ).frame
    plate_counts = pair_counts.where("request_a = request_b").selectExpr(
        "request_a AS request_id", "shared"
    )
    request_totals = plate_counts.join(
        requests.select("request_id", "id_projet"), "request_id"
    )
    return (
        pair_counts.where("request_a < request_b")
        .join(request_totals.toDF("request_a", "plates_a", "project_a"), "request_a")
        .join(request_totals.toDF("request_b", "plates_b", "project_b"), "request_b")
        .selectExpr(
            "request_a",
            "request_b",
            "project_a = project_b AS same_project",
            "plates_a",
            "plates_b",
            "shared",
            "try_divide(shared, plates_a + plates_b - shared) AS jaccard",
        )
    )


def pseudonymize_reads(
    reads: DataFrame, requests: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each project's reads with the plate replaced by its registry id and home postal area."""
    read_columns = [
        "sk_f_lect",
        "horodatage_lecture",
        "latitude",
        "longitude",
        "ind_infraction",
    ]
    project_reads = join_covering_requests(
        reads.select("date_lecture", "plaque", *read_columns), requests, BY_PROJECT
    )
    plate_lookup = get_earliest_registrations(registry).select(
        *_PROJECT_PLATE_KEY, "id_plaque", "rta"
    )
    enriched_reads = lookup_join(
        project_reads, plate_lookup, _PROJECT_PLATE_KEY, "left", spread_by=["sk_f_lect"]
    )
    return enriched_reads.select("id_projet", *read_columns, "id_plaque", "rta")


def zone_counts(reads: DataFrame, zones: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the reads and plates inside each zone, and the reads on its project's dates.

    Counts are null for a zone with an invalid boundary. Boundaries are deduplicated, so one shared
    by several zones is only evaluated once.
    """
    shapes = checkpoint(
        zones.groupBy("boundary_wkt").agg(F.min("zone_id").alias("shape"))
    )
    edges = checkpoint(
        parse_boundary_edges(shapes.frame.withColumnRenamed("shape", "zone_id"))
    ).frame
    points = reads.where(has_fix()).select(
        "sk_f_lect", "longitude", "latitude", "plaque", "date_lecture"
    )
    dimensions = ["plaque", "date_lecture"]
    # Rows in the per-plate grouping set have a null date and roll up to one total row per shape.
    totals = checkpoint(
        join_reads_to_zones(points, edges)
        .withColumnRenamed("zone_id", "shape")
        .groupingSets(
            [["shape", dimension] for dimension in dimensions], "shape", *dimensions
        )
        .agg(F.count("*").alias("reads"))
        .groupBy("shape", "date_lecture")
        .agg(
            F.sum("reads").alias("read_count"), F.count_if(has_plate()).alias("plates")
        )
    )
    shape_totals = totals.frame.where("date_lecture IS NULL")
    daily_counts = totals.narrow(totals.frame.where("date_lecture IS NOT NULL"))

    zone_shapes = lookup_join(zones, shapes, ["boundary_wkt"], "left").select(
        "zone_id", "id_projet", "shape"
    )
    study_counts = (
        StudyCalendar.of(requests, BY_PROJECT)
        .flag(lookup_join(zone_shapes, daily_counts, ["shape"]), "in_study")
        .where("in_study")
        .groupBy("zone_id")
        .agg(F.sum("read_count").alias("study_read_count"))
    )
    valid_shapes = edges.selectExpr("zone_id AS shape", "true AS sound").distinct()
    zone_totals = lookup_join(
        zone_shapes, valid_shapes.join(shape_totals, "shape", "left"), ["shape"], "left"
    )
    count_columns = ("read_count", "plates", "study_read_count")
    return zone_totals.join(study_counts, "zone_id", "left").select(
        "zone_id",
        F.col("sound").isNotNull().alias("sound"),
        *(
            F.when(F.col("sound"), F.zeroifnull(name)).alias(name)
            for name in count_columns
        ),
    )


def zone_positions(
    reads: DataFrame, zones: DataFrame, requests: DataFrame, roads: DataFrame
) -> DataFrame:
    """Return each zone's reads on its project's dates, with their segment and position along it."""
    covered_reads = join_covering_requests(
        reads.select("sk_f_lect", "date_lecture", "longitude", "latitude"),
        requests,
        by=[],
    )
    zone_reads = join_reads_to_zones(
        reads_on_roads(covered_reads, roads),
        checkpoint(parse_boundary_edges(zones)).frame,
    )
    project_reads = lookup_join(
        zone_reads,
        zones.select("zone_id", "id_projet"),
        ["zone_id"],
        spread_by=["sk_f_lect"],
    )
    reads_in_study = (
        StudyCalendar.of(requests, BY_PROJECT)
        .flag(project_reads, "in_study")
        .where("in_study")
    )
    return reads_in_study.select(
        "zone_id", "id_projet", "sk_f_lect", "segment", "distance_sur_segment", "side"
    )


def daily_plate_sketches(reads: DataFrame) -> DataFrame:
    """Build a fixed-size, mergeable HyperLogLog sketch of each day's plates, storing no plate text."""
    sketch = F.hll_sketch_agg(F.xxhash64("plaque"), SKETCH_PRECISION)
    return reads.groupBy("date_lecture").agg(
        F.count("*").alias("reads"), sketch.alias("sketch")
    )


def estimate_distinct_plates(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate distinct plates per request and per project, with each request's exact read count."""
    request_sketches = join_covering_requests(sketches, requests)
    distinct_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    request_totals = request_sketches.groupBy("request_id").agg(
        F.sum("reads").alias("read_count"), distinct_estimate.alias("request_plates")
    )
    project_totals = request_sketches.groupBy("id_projet").agg(
        distinct_estimate.alias("project_plates")
    )
    return (
        requests.join(request_totals, "request_id", "left")
        .join(project_totals, "id_projet", "left")
        .select(
            "request_id", "id_projet", "read_count", "request_plates", "project_plates"
        )
        .fillna(0)
    )
