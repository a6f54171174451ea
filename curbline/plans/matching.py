"""Build the matched-reads table: a period's reads with their road, position, lap and direction."""

import hashlib
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from curbline.functions.clock import parse_local_datetime
from curbline.functions.points import has_fix
from curbline.functions.projection import located_on_plane
from curbline.operators import laps
from curbline.operators.checks import IntegrityError
from curbline.operators.hull import compute_convex_hulls
from curbline.operators.joins import join_range_partitioned
from curbline.operators.road_match import ON_ROAD_M, RoadIndex
from curbline.parallel import run_concurrently
from curbline.schemas import MATCHED_READS_AUDIT, READ_ORDER
from curbline.scratch import Measured, checkpoint, measure
from curbline.sources.tables import Pending
from curbline.warehouse import Warehouse

# Fact table columns carried through to the matched-reads table.
MATCHED_COLUMNS = (
    "sk_f_lect",
    "sk_d_vehicule",
    "horodatage_lecture",
    "latitude",
    "longitude",
    "plaque",
    "ind_infraction",
    "province_plaque",
)
_ROAD_COLUMNS = ("segment", "distance_sur_segment")
_LAP_COLUMNS = ("id_tour", "horodatage_tour", "direction")
_SAVED_MATCHES_TABLE = "saved_matches"


@dataclass(frozen=True)
class Period:
    """A time interval with an exclusive start."""

    start: datetime
    end: datetime

    @classmethod
    def local(cls, start: str, end: str) -> "Period":
        return cls(
            parse_local_datetime(start).astimezone(UTC),
            parse_local_datetime(end).astimezone(UTC),
        )

    def holds(self, timestamp: Column, include_end: bool) -> Column:
        return (timestamp > self.start) & (
            timestamp <= self.end if include_end else timestamp < self.end
        )


@dataclass(frozen=True)
class MatchRules:
    """Matching thresholds: the maximum read-to-road distance and the time gap that ends a lap."""

    distance_m: float = ON_ROAD_M
    lap_gap_seconds: int = laps.LAP_GAP_SECONDS


def enrich_reads(
    reads: DataFrame, road_index: RoadIndex, lap_gap_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return reads in the matched-reads schema, clustered by key, and one summary row per lap.

    Reads with no nearby road are dropped before laps are assigned, so lap IDs have no gaps. Laps
    are computed from only the columns they need, then joined back to the remaining columns in the
    shuffle by key.
    """
    audit_cols = MATCHED_READS_AUDIT.names
    matched = checkpoint(
        road_index.nearest(located_on_plane(reads), ["sk_f_lect"]).select(
            *MATCHED_COLUMNS, *_ROAD_COLUMNS, *audit_cols
        )
    )
    lap_input = matched.narrow(
        matched.frame.select(
            *laps.VEHICLE_SEGMENT_KEY, *READ_ORDER, "distance_sur_segment"
        )
    )
    numbered = checkpoint(
        laps.number_laps(lap_input, gap_seconds=lap_gap_seconds)
    ).frame
    summaries = laps.with_lap_ids(laps.summarize_laps(numbered, count_plates=False))
    lap_table = checkpoint(summaries.select(*laps.LAP_KEY, *_LAP_COLUMNS))
    lap_assignments = laps.with_lap_columns(numbered, lap_table, *_LAP_COLUMNS).select(
        "sk_f_lect", "tour", *_LAP_COLUMNS
    )
    enriched = (
        join_range_partitioned(matched, lap_assignments, ["sk_f_lect"], "lap")
        .select(*MATCHED_COLUMNS, *_ROAD_COLUMNS, "lap.*", *audit_cols)
        .withColumnRenamed("horodatage_lecture", "horodatage")
    )
    # Drop laps with a null in the join key, since they match no reads.
    return enriched, lap_table.frame.dropna(subset=laps.LAP_KEY)


def reads_digest() -> Column:
    """Return an aggregate checksum of the read columns that matching retains."""
    return F.bit_xor(F.xxhash64(*MATCHED_COLUMNS))


def roads_digest() -> Column:
    """Return an aggregate checksum of the road columns that matching uses."""
    return F.bit_xor(F.xxhash64("segment", "vertices"))


def build_matched_reads(
    warehouse: Warehouse,
    reads: DataFrame | Measured,
    roads: DataFrame | Measured,
    period: Period,
    rules: MatchRules = MatchRules(),
    index: RoadIndex | None = None,
) -> bool:
    """Overwrite the matched-reads table with the period's matches. Return True on a cache hit.

    Results are cached under a fingerprint of the period, the rules and the contents of the reads
    and roads. Uncommitted results and results built from other inputs are never reused. The convex
    hull of the period's reads is appended to the `study_boundaries` table.

    `Measured` inputs are not rescanned for the fingerprint, and must carry their `reads_digest` or
    `roads_digest` in `totals["digest"]`. `Measured` reads must already be filtered to the period.
    Pass `index` to reuse a road index across periods.
    """
    if index and index.radius_m != rules.distance_m:
        raise ValueError(
            f"the roads are indexed for {index.radius_m} m, not {rules.distance_m} m"
        )
    if not isinstance(reads, Measured):
        period_reads = reads.where(
            period.holds(F.col("horodatage_lecture"), include_end=True)
        )
        reads = measure(period_reads.select(*MATCHED_COLUMNS), digest=reads_digest())
    if not isinstance(roads, Measured):
        roads = measure(roads.select("segment", "vertices"), digest=roads_digest())
    table = warehouse.matched_reads()
    fingerprint = _compute_fingerprint(reads, roads, period, rules)
    cached_versions = table.notes.get(_SAVED_MATCHES_TABLE, {})
    if fingerprint in cached_versions:
        table.restore(cached_versions[fingerprint])
        return True

    def stage_matched_reads() -> Pending:
        road_index = index or RoadIndex.build(roads.frame, rules.distance_m)
        enriched, lap_table = enrich_reads(
            reads.frame, road_index, rules.lap_gap_seconds
        )
        observation = Observation()
        staged = table.stage_overwrite(
            _observe_distinct_keys(enriched, observation), clustered=True
        )
        _validate_matched_reads(staged, observation.get["keys"], lap_table)
        return staged

    pending, _ = run_concurrently(
        warehouse.spark,
        stage_matched_reads,
        lambda: _save_boundary(warehouse, reads.frame, period, fingerprint),
    )
    pending.commit(
        **{_SAVED_MATCHES_TABLE: {**cached_versions, fingerprint: table.number + 1}}
    )
    return False


def _compute_fingerprint(
    reads: Measured, roads: Measured, period: Period, rules: MatchRules
) -> str:
    inputs = {"reads": reads, "roads": roads}.items()
    digests = [
        (name, dataset.rows, dataset.totals["digest"])
        for name, dataset in inputs
        if dataset.rows
    ]
    return hashlib.sha256(repr((period, rules, digests)).encode()).hexdigest()


def _observe_distinct_keys(enriched: DataFrame, observation: Observation) -> DataFrame:
    """Observe the distinct key count as `keys`. The input is clustered by key, avoiding a shuffle."""
    running_window = Window.partitionBy("sk_f_lect").rowsBetween(
        Window.unboundedPreceding, 0
    )
    flagged = enriched.withColumn(
        "_new_key", F.count("sk_f_lect").over(running_window) == 1
    )
    return flagged.observe(observation, F.count_if("_new_key").alias("keys")).drop(
        "_new_key"
    )


def _validate_matched_reads(
    staged: Pending, distinct_key_count: int, lap_table: DataFrame
) -> None:
    if distinct_key_count != staged.rows:
        raise IntegrityError(
            f"{staged.rows} matched reads have only {distinct_key_count} different keys"
        )
    (lap_count,) = lap_table.agg(F.count_distinct("id_tour")).first()
    # The max lap ID is at least the lap count, so Parquet statistics can skip nearly all reads.
    last_lap_reads = staged.preview().where(F.col("id_tour") >= lap_count)
    (max_lap_id,) = last_lap_reads.agg(F.zeroifnull(F.max("id_tour"))).first()
    if lap_count != max_lap_id:
        raise IntegrityError(f"{lap_count} laps are numbered up to {max_lap_id}")


def _save_boundary(
    warehouse: Warehouse, reads: DataFrame, period: Period, fingerprint: str
) -> None:
    table = warehouse.table("study_boundaries")
    if fingerprint in table.notes:
        return
    hull_vertices = compute_convex_hulls(
        reads.where(has_fix()).withColumn("area", F.lit(0)), "area"
    ).select(
        F.lit(fingerprint).alias("fingerprint"),
        F.lit(period.start).alias("period_start"),
        F.lit(period.end).alias("period_end"),
        "corner_no",
        "longitude",
        "latitude",
    )
    table.stage_append(hull_vertices).commit(**{fingerprint: True})
