"""Jobs that update stored reads by key. Each job applies its updates atomically."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.clock import utc_day_range
from curbline.functions.fields import evaluate_once
from curbline.functions.points import coordinates_from_wkt, make_point, make_read_point
from curbline.functions.projection import PLANE
from curbline.operators.joins import broadcast_if_small, lookup_join
from curbline.operators.road_match import RoadIndex, reads_on_roads
from curbline.operators.roads import normalize_road_columns
from curbline.operators.spaces import assign_spaces, infer_spaces
from curbline.parallel import run_concurrently
from curbline.plans.matching import (
    MATCHED_COLUMNS,
    MatchRules,
    Period,
    build_matched_reads,
    reads_digest,
    roads_digest,
)
from curbline.plans.roads import replace_roads
from curbline.schemas import COORDINATE
from curbline.scratch import checkpoint, measure, measure_during
from curbline.sources.tables import Pending, Table, new_value
from curbline.warehouse import FINISHED_CORRECTIONS, Warehouse

_POSITION = ("longitude", "latitude", "geom_point")


@dataclass(frozen=True)
class SideSwap:
    """A period (bounds excluded) in which a vehicle recorded reads with left and right swapped."""

    vehicle: str
    period: Period

    @property
    def label(self) -> str:
        """The `mirrored_by` value for reads updated by this correction."""
        return f"{self.period.start.isoformat()}/{self.period.end.isoformat()}"

    def affects(self, timestamp_col: str) -> Column:
        """Return a predicate for this vehicle's reads whose `timestamp_col` is in the period."""
        in_period = self.period.holds(F.col(timestamp_col), include_end=False)
        return (F.col("sk_d_vehicule") == self.vehicle) & in_period


def mirror_across_road(matched: DataFrame) -> DataFrame:
    """Reflect each position across its nearest road point (`foot_x`, `foot_y`)."""
    projected = PLANE.to_plane(matched, "longitude", "latitude")
    mirrored = PLANE.to_degrees(projected, "2 * foot_x - x", "2 * foot_y - y").drop(
        "x", "y"
    )
    return mirrored.withColumns(
        {c: F.col(c).cast(COORDINATE) for c in ("longitude", "latitude")}
    )


def stage_side_correction(
    warehouse: Warehouse,
    roads: DataFrame,
    swap: SideSwap,
    rules: MatchRules = MatchRules(),
    index: RoadIndex | None = None,
) -> Pending:
    """Overwrite the roads and matched-reads tables, and stage the mirrored reads for commit.

    The correction is idempotent. A mirrored read retains its recorded position and is flagged in
    the same commit. Matching always uses recorded positions and flagged reads are not updated, so
    reruns and overlapping periods cannot mirror a read twice. Reads with no nearby road are
    left unchanged.

    Only partitions that may overlap the period are scanned. The commit metadata records the
    matching inputs and the number of affected reads left unmirrored. If these are unchanged, a
    rerun has nothing to mirror and returns after one scan. Pass `index` to reuse a road index
    across corrections on the same roads.
    """
    table, period = warehouse.reads(), swap.period
    original_reads = (
        table.read(audit=True, days=utc_day_range(period.start, period.end))
        .where(period.holds(F.col("horodatage_lecture"), include_end=True))
        .withColumns(
            {c: F.coalesce(f"recorded_{c}", c) for c in ("longitude", "latitude")}
        )
        .select(*MATCHED_COLUMNS, "date_lecture", "mirrored_by")
    )
    needs_mirroring = swap.affects("horodatage_lecture") & F.col("mirrored_by").isNull()
    finished_corrections = table.notes.get(FINISHED_CORRECTIONS, {})
    correction_key = f"{swap.vehicle} {swap.label}"
    # Skip the checkpoint when rerunning a finished correction: its reads are rarely scanned twice.
    measure_fn = measure if correction_key in finished_corrections else checkpoint
    write_roads = partial(replace_roads, warehouse)
    reads, road_network = run_concurrently(
        warehouse.spark,
        lambda: measure_fn(
            original_reads, digest=reads_digest(), unmarked=F.count_if(needs_mirroring)
        ),
        lambda: measure_during(
            write_roads, normalize_road_columns(roads), digest=roads_digest()
        ),
    )
    build_matched_reads(warehouse, reads, road_network, period, rules, index)

    current_state = {
        "reads": [reads.rows, reads.totals["digest"]],
        "roads": [road_network.rows, road_network.totals["digest"]],
        "distance_m": rules.distance_m,
        "unmarked": reads.totals["unmarked"],
    }
    if finished_corrections.get(correction_key) == current_state:
        return table.unchanged()
    matched = (
        warehouse.matched_reads().read(audit=True).where(swap.affects("horodatage"))
    )
    nearest_road_points = matched.select("sk_f_lect", "foot_x", "foot_y")
    reads_to_mirror = reads.frame.where(needs_mirroring).join(
        nearest_road_points, "sk_f_lect"
    )
    pending = _stage_mirroring(table, reads_to_mirror, swap.label)
    updated_state = {
        **current_state,
        "unmarked": current_state["unmarked"] - pending.rows,
    }
    return pending.noting(
        **{
            FINISHED_CORRECTIONS: {
                **finished_corrections,
                correction_key: updated_state,
            }
        }
    )


def correct_side_of_street(
    warehouse: Warehouse,
    roads: DataFrame,
    swap: SideSwap,
    rules: MatchRules = MatchRules(),
    index: RoadIndex | None = None,
) -> int:
    """Mirror a vehicle's reads across their road centrelines and return the number updated."""
    return stage_side_correction(warehouse, roads, swap, rules, index).commit()


def correct_detected_swaps(
    warehouse: Warehouse, roads: DataFrame | RoadIndex, detected_swaps: DataFrame
) -> int:
    """Mirror the reads of multiple vehicles in one pass and return the number updated.

    `detected_swaps` has one row per `sk_d_vehicule`, with the `start_time` and `end_time` of its
    first and last affected reads. Reads already mirrored by any correction are skipped.
    """
    table = warehouse.reads()
    periods = detected_swaps.select("sk_d_vehicule", "start_time", "end_time")
    vehicle_reads = lookup_join(
        table.read(audit=True), periods, ["sk_d_vehicule"], spread_by=["sk_f_lect"]
    )
    affected_reads = vehicle_reads.where(
        "horodatage_lecture BETWEEN start_time AND end_time"
    )
    return _stage_mirroring(
        table, reads_on_roads(affected_reads, roads), "detected"
    ).commit()


def apply_position_fixes(warehouse: Warehouse, fixes: DataFrame) -> DataFrame:
    """Apply each read's latest valid position fix and return the `sk_f_lect` and `fix_id` pairs.

    Fixes with an invalid WKT point or an unknown read key are written to the `rejected_fixes`
    table.
    """
    table = warehouse.reads()
    longitude, latitude = coordinates_from_wkt(F.col("point_wkt"))
    parsed = evaluate_once(fixes, longitude=longitude, latitude=latitude)
    is_valid = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    latest_fixes = checkpoint(
        parsed.where(is_valid)
        .groupBy("sk_f_lect")
        .agg(
            F.max(F.struct("issued_at", "fix_id", "longitude", "latitude")).alias("fix")
        )
        .select("sk_f_lect", "fix.*")
    )
    read_keys = table.read().select("sk_f_lect", "date_lecture")
    matched_fixes = checkpoint(
        read_keys.join(broadcast_if_small(latest_fixes), "sk_f_lect")
    )

    unmatched_fixes = lookup_join(
        parsed.where(is_valid),
        matched_fixes,
        ["sk_f_lect"],
        "left_anti",
        spread_by=["fix_id"],
    )
    invalid_fixes = parsed.where(~is_valid).withColumn(
        "problem", F.lit("unsound point")
    )
    rejected_fixes = invalid_fixes.unionByName(
        unmatched_fixes.withColumn("problem", F.lit("unknown read"))
    )
    rejection_report = rejected_fixes.select(*fixes.columns, "problem").distinct()
    updates = matched_fixes.frame.withColumn("geom_point", make_read_point())
    pending, _ = run_concurrently(
        warehouse.spark,
        lambda: table.stage_update(updates, "sk_f_lect", _POSITION),
        lambda: warehouse.table("rejected_fixes").overwrite(rejection_report),
    )
    pending.commit()
    return matched_fixes.frame.select("sk_f_lect", "fix_id")


def derive_segments(warehouse: Warehouse, roads: DataFrame) -> DataFrame:
    """Populate `no_troncon_derive` for road-matched reads; return their `sk_f_lect` and `side`."""
    table = warehouse.reads()
    derived_segment = F.col("segment").cast("string")
    matched = checkpoint(
        reads_on_roads(table.read(), roads).select(
            "sk_f_lect",
            "date_lecture",
            "side",
            derived_segment.eqNullSafe(F.col("no_troncon_derive")).alias("up_to_date"),
            derived_segment.alias("no_troncon_derive"),
        )
    ).frame
    updates = matched.where("NOT up_to_date").drop("side", "up_to_date")
    table.stage_update(updates, "sk_f_lect", ["no_troncon_derive"]).commit()
    return matched.select("sk_f_lect", "side")


def derive_spaces(warehouse: Warehouse, roads: DataFrame) -> int:
    """Infer the parking spaces along each curb and update each read's space and segment.

    Overwrites the `parking_spaces` table. Space names are unique only within a segment and are not
    stable across runs, so every road-matched read is refreshed. Reads outside any space get a null
    `no_place_derivee`. Returns the number of reads updated.
    """
    table = warehouse.reads()
    derived_cols = ["no_troncon_derive", "no_place_derivee"]
    matched = checkpoint(
        reads_on_roads(table.read(), roads).select(
            "sk_f_lect",
            "date_lecture",
            "segment",
            "side",
            "distance_sur_segment",
            F.struct(*derived_cols).alias("stored"),
        )
    ).frame
    spaces_table = warehouse.table("parking_spaces")
    spaces_table.overwrite(infer_spaces(matched, roads))
    assigned = assign_spaces(matched, spaces_table.read()).withColumns(
        {
            "no_troncon_derive": F.col("segment").cast("string"),
            "no_place_derivee": F.col("space"),
        }
    )
    updates = assigned.where(~F.struct(*derived_cols).eqNullSafe(F.col("stored")))
    return table.stage_update(
        updates.select("sk_f_lect", "date_lecture", *derived_cols),
        "sk_f_lect",
        derived_cols,
    ).commit()


def _stage_mirroring(table: Table, matched: DataFrame, label: str) -> Pending:
    """Stage an update that mirrors the unmirrored reads in `matched` and tags them with `label`."""
    derived_exprs = {
        "geom_point": make_point(new_value("longitude"), new_value("latitude")),
        "mirrored_by": F.lit(label),
        "recorded_longitude": F.col("longitude"),
        "recorded_latitude": F.col("latitude"),
    }
    mirrored = mirror_across_road(matched.where(F.col("mirrored_by").isNull()))
    update_cols = ["longitude", "latitude"]
    vehicle_day_cols = ["sk_d_vehicule", "date_lecture"]
    updates = mirrored.select("sk_f_lect", *vehicle_day_cols, *update_cols)
    return table.stage_update(
        updates,
        "sk_f_lect",
        update_cols,
        within=vehicle_day_cols,
        derived=derived_exprs,
    )
