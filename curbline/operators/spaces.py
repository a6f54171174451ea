"""Infer parking spaces from peaks in read density along each curb.

Reads are pre-aggregated per metre of curb, so window partition size is bounded by road length,
regardless of how often the road was patrolled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.operators.joins import lookup_join
from curbline.operators.roads import interpolate

# Extent of a space on either side of its density peak: about half a car length plus margin.
HALF_SPACE_M = 3
MIN_READS = 2

_CURB_KEY = ("segment", "side")
_STRETCH_M = 100


def infer_spaces(
    matched_reads: DataFrame, roads: DataFrame, min_reads: int = MIN_READS
) -> DataFrame:
    """Infer parking spaces from road-matched reads.

    A space is a local maximum of smoothed read density within `HALF_SPACE_M`, supported by at
    least `min_reads` nearby reads. It is labelled by side and order along the road (`R1`, `R2`,
    `L1`) and covers `first_metre` to `last_metre`. Its centre is `distance_sur_segment` along the
    road; `longitude` and `latitude` give the corresponding point on the centreline.
    """
    reads_per_metre = (
        matched_reads.where("side != 0")
        .groupBy(*_CURB_KEY, _metre_bucket())
        .agg(
            F.count("*").alias("reads"),
            F.sum("distance_sur_segment").alias("distances"),
        )
    )
    curb_window = Window.partitionBy(*_CURB_KEY).orderBy("metre")

    def rolling(aggregate: Column, radius_m: int) -> Column:
        return aggregate.over(curb_window.rangeBetween(-radius_m, radius_m))

    # Nested box sums add up to a triangular kernel.
    box_sums = [rolling(F.sum("reads"), radius_m) for radius_m in range(HALF_SPACE_M)]
    smoothed = reads_per_metre.withColumns(
        {
            "density": sum(box_sums[1:], box_sums[0]),
            "support": box_sums[-1],
            "distance_sur_segment": rolling(F.sum("distances"), HALF_SPACE_M - 1)
            / box_sums[-1],
        }
    )
    peak_metre = rolling(
        F.max_by("metre", F.struct("density", -F.col("metre"))), HALF_SPACE_M
    )
    peaks = smoothed.withColumn("highest", peak_metre).where(
        (F.col("metre") == F.col("highest")) & (F.col("support") >= min_reads)
    )

    metre = F.col("metre")
    lower_bound = F.floor((F.lag(metre).over(curb_window) + metre) / 2) + 1
    upper_bound = F.floor((F.lead(metre).over(curb_window) + metre) / 2)
    spaces = peaks.select(
        *_CURB_KEY,
        F.concat(
            F.expr("if(side = 1, 'R', 'L')"), F.row_number().over(curb_window)
        ).alias("space"),
        F.greatest(metre - HALF_SPACE_M, lower_bound).alias("first_metre"),
        F.least(metre + HALF_SPACE_M, upper_bound).alias("last_metre"),
        # Round down to the millimetre so the mean position cannot overshoot the end of the road.
        (F.floor(F.col("distance_sur_segment") * 1000) / 1000).alias(
            "distance_sur_segment"
        ),
        "support",
    )
    return interpolate(spaces, roads)


def assign_spaces(matched_reads: DataFrame, spaces: DataFrame) -> DataFrame:
    """Add the `space` containing each road-matched read, or null if there is none."""
    first_bucket, last_bucket = (
        F.floor(F.col(end) / _STRETCH_M) for end in ("first_metre", "last_metre")
    )
    join_keys = [*_CURB_KEY, "_stretch"]
    space_lookup = (
        spaces.withColumn("_stretch", F.explode(F.sequence(first_bucket, last_bucket)))
        .groupBy(*join_keys)
        .agg(
            F.collect_list(F.struct("space", "first_metre", "last_metre")).alias(
                "_spaces"
            )
        )
    )
    metre = F.floor("distance_sur_segment")
    bucketed_reads = matched_reads.withColumn("_stretch", F.floor(metre / _STRETCH_M))
    containing_spaces = F.filter(
        "_spaces", lambda s: metre.between(s["first_metre"], s["last_metre"])
    )
    return (
        lookup_join(
            bucketed_reads, space_lookup, join_keys, "left", spread_by=["sk_f_lect"]
        )
        .withColumn("space", F.get(containing_spaces, 0)["space"])
        .drop("_stretch", "_spaces")
    )


def _metre_bucket() -> Column:
    return F.floor("distance_sur_segment").alias("metre")
