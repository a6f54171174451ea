"""Compare the two vendors' equipment where their vehicles passed the same parked car.

Reads at one point, meaning the same position and timestamp, are joined once and weighted by their
count, so duplicates add no cost to the proximity join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.clock import MICROS_PER_SECOND
from curbline.functions.fields import has_plate
from curbline.functions.projection import located_on_plane
from curbline.operators.joins import lookup_join
from curbline.operators.proximity import join_within_radius
from curbline.operators.road_match import TIE_M
from curbline.parallel import run_concurrently
from curbline.scratch import Measured, checkpoint
from curbline.sources.feeds import PATROL, SCAN

# Two reads within this distance and time window may be of the same car.
MATCH_RADIUS_M = 8
MATCH_WINDOW_SECONDS = 900

_POSITION_TIME_COLUMNS = ["x", "y", "time"]


def compare_vendor_reads(reads: DataFrame) -> DataFrame:
    """Return each located scan read with its number of patrol `candidates` and the nearest one.

    `same_plate` compares its plate with the nearest candidate's, and `any_same_plate` with all of them.
    """
    time_micros = F.unix_micros("horodatage_lecture").alias("time")
    located_reads = located_on_plane(reads).select(
        "sk_f_lect", "techno", "plaque", "x", "y", time_micros
    )
    checkpointed = checkpoint(located_reads).frame
    patrol_reads, scan_reads = (
        checkpointed.where(F.col("techno") == vendor.name) for vendor in (PATROL, SCAN)
    )
    nearest_matches, plate_matches = run_concurrently(
        reads.sparkSession,
        lambda: _find_nearest_patrol_reads(patrol_reads, scan_reads),
        lambda: checkpoint(_confirmed_plates(patrol_reads, scan_reads)),
    )
    joined = lookup_join(
        lookup_join(scan_reads, nearest_matches, _POSITION_TIME_COLUMNS, "left"),
        plate_matches,
        [*_POSITION_TIME_COLUMNS, "plaque"],
        "left",
    )
    has_match = F.col("partner").isNotNull()
    same_plate = has_plate() & (F.col("partner.plaque") == F.col("plaque"))
    return joined.select(
        "sk_f_lect",
        F.zeroifnull("candidates").alias("candidates"),
        F.col("partner.sk_f_lect").alias("partner_key"),
        F.when(has_match, same_plate).alias("same_plate"),
        F.when(has_match, F.col("confirmed").isNotNull()).alias("any_same_plate"),
    )


def _find_nearest_patrol_reads(
    patrol_reads: DataFrame, scan_reads: DataFrame
) -> Measured:
    """Count the patrol reads near each scan point and find the nearest one.

    Reads within `TIE_M` of the minimum distance are tied, and the lowest key breaks the tie. The
    minimum is unknown during aggregation, so the lowest-key read is kept for the nearest distance
    bin in each of two staggered grids. All ties share a bin in one of them. A point only needs a
    second pass if the read kept for that bin is not among the ties.
    """
    patrol_points = patrol_reads.groupBy(*_POSITION_TIME_COLUMNS).agg(
        F.count("*").alias("reads"),
        F.min(F.struct("sk_f_lect", "plaque")).alias("first_read"),
    )

    def build_bin_sql(distance_sql: str, offset: int) -> str:
        return f"floor(({distance_sql} / {TIE_M}D + {offset}) / 4)"

    def build_nearest_sql(offset: int) -> str:
        return f"min(struct({build_bin_sql('distance_m', offset)} AS bin, first_read, distance_m))"

    tie_threshold_sql = f"(min(distance_m) + {TIE_M}D)"
    same_bin_sql = (
        f"{build_bin_sql('min(distance_m)', 0)} = {build_bin_sql(tie_threshold_sql, 0)}"
    )
    matches = checkpoint(
        _near(patrol_points, scan_reads.select(*_POSITION_TIME_COLUMNS).distinct())
        .groupBy("centre")
        .agg(
            F.sum("reads").alias("candidates"),
            F.expr(f"{tie_threshold_sql} AS tied_m"),
            F.expr(
                f"if({same_bin_sql}, {build_nearest_sql(0)}, {build_nearest_sql(2)}) AS best"
            ),
        )
        .selectExpr(
            "*", "if(best.distance_m <= tied_m, best.first_read, NULL) AS partner"
        ),
        doubts=F.count_if(F.col("partner").isNull()),
    )
    resolved = matches.frame.select("centre", "candidates", "partner").dropna()
    if matches.totals["doubts"]:
        unresolved = matches.frame.where("partner IS NULL")
        pairs = lookup_join(
            _near(patrol_points, unresolved.select("centre.*")), unresolved, ["centre"]
        )
        ties = pairs.where("distance_m <= tied_m").groupBy("centre", "candidates")
        resolved = resolved.union(ties.agg(F.min("first_read")))
    return matches.narrow(resolved.select("centre.*", "candidates", "partner"))


def _confirmed_plates(patrol_reads: DataFrame, scan_reads: DataFrame) -> DataFrame:
    """Return the scan points and plates that have a nearby patrol read with the same plate."""
    join_inputs = (
        df.where(has_plate()).select(*_POSITION_TIME_COLUMNS, "plaque").distinct()
        for df in (patrol_reads, scan_reads)
    )
    return (
        _near(*join_inputs, "plaque")
        .selectExpr("centre.*", "plaque", "true AS confirmed")
        .distinct()
    )


def _near(
    patrol_points: DataFrame, scan_points: DataFrame, *join_keys: str
) -> DataFrame:
    """Join patrol points to scan points (as `centre`) near in space and time with equal `join_keys`."""
    time_micros = F.col("time")
    window_micros = MATCH_WINDOW_SECONDS * MICROS_PER_SECOND

    def to_time_bucket(micros: Column) -> Column:
        return F.floor(micros / (2 * window_micros))

    candidate_buckets = F.explode(
        F.sequence(
            to_time_bucket(time_micros - window_micros),
            to_time_bucket(time_micros + window_micros),
        )
    )
    pairs = join_within_radius(
        patrol_points.withColumn("slot", to_time_bucket(time_micros)),
        scan_points.withColumn("slot", candidate_buckets),
        MATCH_RADIUS_M,
        on=["slot", *join_keys],
    )
    return pairs.where(F.abs(time_micros - F.col("centre.time")) <= window_micros)
