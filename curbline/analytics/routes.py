"""Map matching of GPS traces to the road network, and route reconstruction.

The approach follows Newson and Krumm, "Hidden Markov map matching through noise and sparseness"
(2009): every road near a read is a candidate, and the most likely sequence of roads is selected.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.clock import seconds_between
from curbline.functions.fields import evaluate_once, is_single_vehicle
from curbline.functions.points import distance
from curbline.functions.projection import PLANE, located_on_plane
from curbline.functions.runs import enumerate_runs
from curbline.operators.checks import find_duplicate_key
from curbline.operators.graphs import find_shortest_routes
from curbline.operators.joins import lookup_join
from curbline.operators.road_match import SEARCH_RADIUS_M, RoadIndex, locate_on_own_road
from curbline.operators.roads import build_directed_links, with_junctions
from curbline.operators.timeline import (
    Timeline,
    previous_non_null,
    row_number,
    running_sum,
)
from curbline.operators.traces import TRACE_GAP_SECONDS, split_into_traces
from curbline.operators.viterbi import Moves, get_block_length, find_min_cost_moves
from curbline.schemas import READ_ORDER
from curbline.scratch import Measured, checkpoint

# Map matching costs. A read's emission cost is its squared offset divided by this variance. The
# transition cost is `TURN_COST` between connected roads and `JUMP_COST` between disconnected ones.
OFFSET_VARIANCE_M2 = 50
TURN_COST = 2
JUMP_COST = 10

# The distance a patrol can travel between two reads is bounded by this speed, plus a tolerance.
MAX_SPEED_MPS = 20
DISTANCE_TOLERANCE_M = 100

# Route penalties, in metres driven: for a break in the route, and per metre that the reads on a
# street advance against the selected direction.
BREAK_COST_M = 3000
OPPOSITE_DIRECTION_COST = 10

_READ_DETAIL_COLUMNS = ("sk_d_vehicule", "horodatage_lecture", "x", "y")


def match_traces(
    reads: DataFrame, roads: DataFrame, keep: Sequence[str] = _READ_DETAIL_COLUMNS
) -> DataFrame:
    """Assign each read its `segment` on the trace's minimum-cost path, with that `trace_cost`.

    Unlike nearest-road matching, this keeps a noisy read near a junction on the street being driven.
    The output includes the read key, `trace_id` and `position`. `keep` selects from the vehicle,
    timestamp and projected coordinates (all by default); fewer columns make the shuffles smaller.
    """
    read_columns = [
        name
        for name in ("sk_d_vehicule", *READ_ORDER, *"xy")
        if name in ("sk_f_lect", *keep)
    ]
    candidates = _candidate_roads(reads, roads).drop(
        *(axis for axis in "xy" if axis not in keep)
    )
    traces = split_into_traces(checkpoint(candidates))
    join_keys = ["trace_id", "position"]
    block_length = get_block_length(reads.sparkSession)
    # Carry candidates across block boundaries: only a block's first read has no preceding row.
    boundary_candidates = traces.frame.where(
        f"(position + 1) % {block_length} = 0"
    ).selectExpr("trace_id", "position + 1 AS position", "roads AS roads_before")
    steps = lookup_join(
        traces.frame.select(*join_keys, *read_columns, "roads"),
        boundary_candidates,
        join_keys,
        "left",
        join_keys,
    )
    return find_min_cost_moves(
        steps, traces.totals["longest"], _build_road_transitions, read_columns
    ).selectExpr(*join_keys, *read_columns, "state AS segment", "cost AS trace_cost")


def snap_reads_to_roads(reads: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each read's nearest point on its road from `match_traces`, and the distance along it."""
    matched = match_traces(reads, roads).select(
        "sk_f_lect", "trace_id", "segment", "x", "y"
    )
    snapped = PLANE.to_degrees(
        locate_on_own_road(matched, roads, ["sk_f_lect"]), "foot_x", "foot_y"
    )
    return snapped.drop("x", "y", "foot_x", "foot_y")


def reconstruct_routes(reads: DataFrame, roads: DataFrame) -> DataFrame:
    """Return the streets of each trace's route in driving order, including those without reads.

    The streets from `match_traces` are connected by the shortest legal paths feasible in the time
    between their reads. Each gets the `direction` that minimizes the total route length and agrees
    with the order of its reads. Within a `leg_no`, every step starts where the previous one ended.
    A new leg starts where no such path exists, for example after a GPS error. Streets traversed
    without any reads have a `read_count` of 0 and a null `first_time`.
    """
    visits = _street_visits(match_traces(reads, roads))
    links = checkpoint(build_directed_links(roads))
    transitions = _build_direction_transitions(visits.frame, links)
    street_columns = ["sk_d_vehicule", "route", "segment", "direction", "length_m"]
    best_path = find_min_cost_moves(
        transitions,
        visits.totals["longest"],
        keep=[*street_columns, "read_count", "first_time"],
    )

    current_street_sql = "struct(segment, direction, length_m)"
    steps = best_path.selectExpr(
        "*",
        f"posexplode(concat(coalesce(route, array()), array({current_street_sql}))) AS (place, street)",
    ).selectExpr(
        "trace_id",
        "sk_d_vehicule",
        "position",
        "place",
        "street.*",
        "int(route IS NULL) AS starts_leg",
        "if(place < array_size(route), 0L, read_count) AS read_count",
        "if(place < array_size(route), NULL, first_time) AS first_time",
    )
    numbered_steps = Timeline.of(
        checkpoint(steps), ["trace_id"], ["position", "place"]
    ).scan(step_no=row_number(), leg_no=running_sum(F.col("starts_leg")))
    return numbered_steps.frame.select(
        "trace_id",
        "sk_d_vehicule",
        "step_no",
        "leg_no",
        "segment",
        "direction",
        "length_m",
        "read_count",
        "first_time",
    )


def _candidate_roads(reads: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each read near a road with its candidate `roads`: segment, cost and both endpoints."""
    distinct_roads = roads.groupBy("vertices").agg(F.min("segment").alias("segment"))
    endpoint_hashes = {
        f"{end}_end": F.xxhash64(f"{end}_junction") for end in ("first", "last")
    }
    road_index = RoadIndex.build(
        with_junctions(distinct_roads).withColumns(endpoint_hashes),
        SEARCH_RADIUS_M,
        nearest_only=False,
        cell_m=2 * SEARCH_RADIUS_M,
        carried=list(endpoint_hashes),
    )
    read_columns = ["sk_f_lect", *_READ_DETAIL_COLUMNS]
    vehicle_reads = reads.where(is_single_vehicle())
    points = located_on_plane(vehicle_reads).select(*read_columns)
    # Duplicate rows count as one read. Checking for duplicates shuffles only the keys.
    if find_duplicate_key(vehicle_reads, ["sk_f_lect"]):
        points = points.distinct()
    emission_costs = F.expr(f"""transform(roads, road -> struct(
            road.segment AS segment, pow(road.offset_m, 2) / {OFFSET_VARIANCE_M2} AS cost,
            road.first_end AS first_end, road.last_end AS last_end))""")
    with_costs = evaluate_once(
        road_index.nearby(points, ["sk_f_lect"]), roads=emission_costs
    )
    # Prune roads that cost more than jumping to the nearest one and back; they are never optimal.
    with_threshold = evaluate_once(
        with_costs, worthwhile=F.array_min("roads.cost") + 2 * JUMP_COST
    )
    return with_threshold.selectExpr(
        *read_columns, "filter(roads, road -> road.cost <= worthwhile) AS roads"
    )


def _build_road_transitions(reads: pa.RecordBatch) -> Moves:
    """Build a transition for every pair of candidate roads of the previous and current read."""
    candidates = reads["roads"]
    boundary_candidates = reads["roads_before"]
    row_indices = np.arange(len(reads))
    prev_indices = row_indices - (reads["position"].to_numpy() > 0)
    source_indices = np.where(
        boundary_candidates.is_valid().to_numpy(zero_copy_only=False),
        len(reads) + row_indices,
        prev_indices,
    )
    candidate_lists = candidates, pa.concat_arrays(
        [candidates, boundary_candidates.cast(candidates.type)]
    ).take(source_indices)
    counts, prev_counts = (
        roads.value_lengths().to_numpy() for roads in candidate_lists
    )
    pair_rows, pair_indices = enumerate_runs(counts * prev_counts)
    segment, emission_cost, *endpoints = _extract_struct_fields(
        candidate_lists[0], pair_rows, pair_indices // prev_counts[pair_rows]
    )
    prev_segment, _, *prev_endpoints = _extract_struct_fields(
        candidate_lists[1], pair_rows, pair_indices % prev_counts[pair_rows]
    )
    is_connected = np.logical_or.reduce(
        [a == b for a in endpoints for b in prev_endpoints]
    )
    transition_cost = np.select(
        [segment == prev_segment, is_connected], [0, TURN_COST], JUMP_COST
    )
    return Moves(pair_rows, prev_segment, segment, emission_cost + transition_cost)


def _extract_struct_fields(
    lists: pa.ListArray, row_indices: np.ndarray, item_indices: np.ndarray
) -> list[np.ndarray]:
    items = lists.values.take(lists.offsets.to_numpy()[row_indices] + item_indices)
    return [field.to_numpy() for field in items.flatten()]


def _street_visits(matched: DataFrame) -> Measured:
    """Group a trace's consecutive reads on one street into visits, with `position` and previous street."""
    current_read = F.struct("position", "horodatage_lecture", "x", "y")
    segment_changed = ~F.col("segment").eqNullSafe(F.col("earlier.segment"))
    with_visit_ids = (
        Timeline.of(checkpoint(matched), ["trace_id"], ["position"])
        .scan(earlier=previous_non_null(F.struct("segment", "horodatage_lecture")))
        .scan(visit=running_sum(segment_changed.cast("int")))
    )
    visits = with_visit_ids.frame.groupBy(
        "trace_id", "sk_d_vehicule", "visit", "segment"
    ).agg(
        F.count("*").alias("read_count"),
        F.min(current_read).alias("first"),
        F.max(current_read).alias("last"),
        F.min(F.when(segment_changed, F.col("earlier"))).alias("earlier"),
    )
    gap_seconds = seconds_between(
        "earlier.horodatage_lecture", "first.horodatage_lecture"
    )
    visit_summaries = visits.select(
        "trace_id",
        "sk_d_vehicule",
        (F.col("visit") - 1).alias("position"),
        "segment",
        "read_count",
        F.col("first.horodatage_lecture").alias("first_time"),
        F.expr("struct(last.x - first.x AS x, last.y - first.y AS y) AS advance"),
        F.col("earlier.segment").alias("segment_before"),
        (DISTANCE_TOLERANCE_M + MAX_SPEED_MPS * gap_seconds).alias("limit_m"),
    )
    return checkpoint(visit_summaries, longest=F.zeroifnull(F.max("position") + 1))


def _build_direction_transitions(visits: DataFrame, links: Measured) -> DataFrame:
    """Build transitions between directions for `find_min_cost_moves`, each with its connecting `route`."""
    to_links = links.frame.selectExpr(
        "segment",
        "direction",
        "length_m",
        "origin AS destination",
        "start AS entry",
        "end",
    )
    from_links = links.frame.selectExpr(
        "segment AS segment_before",
        "bigint(direction) AS before",
        "destination AS origin",
        "end AS start",
    )
    directed_visits = lookup_join(visits, links.narrow(to_links), ["segment"])
    transitions = lookup_join(
        directed_visits, links.narrow(from_links), ["segment_before"], "left"
    )
    od_pairs = (
        transitions.where(distance(F.col("start"), F.col("entry")) <= F.col("limit_m"))
        .groupBy("origin", "destination")
        .agg(F.min("start").alias("start"), F.max("limit_m").alias("limit_m"))
    )
    routes = find_shortest_routes(
        od_pairs,
        links.frame,
        longest_m=DISTANCE_TOLERANCE_M + MAX_SPEED_MPS * TRACE_GAP_SECONDS + 1,
    )
    route_cost_sql = f"if(route_m <= limit_m, route_m, {BREAK_COST_M})"
    progress_sql = "try_divide(advance.x * (end.x - entry.x) + advance.y * (end.y - entry.y), length_m)"
    return lookup_join(
        transitions, routes, ["origin", "destination"], "left"
    ).selectExpr(
        "trace_id",
        "sk_d_vehicule",
        "position",
        "zeroifnull(before) AS before",
        "bigint(direction) AS state",
        f"{route_cost_sql} + {OPPOSITE_DIRECTION_COST} * greatest(-{progress_sql}, 0) AS cost",
        "if(route_m <= limit_m, route, NULL) AS route",
        "segment",
        "direction",
        "length_m",
        "read_count",
        "first_time",
    )
