import random
from collections import defaultdict
from itertools import pairwise

import pytest

from curbline.analytics import routes
from curbline.operators.graphs import (
    connected_components,
    compute_shortest_distances,
    find_shortest_routes,
)
from curbline.operators.roads import normalize_road_columns
from curbline.operators.simplify import simplify
from curbline.operators.traces import split_into_traces
from curbline.operators.viterbi import find_min_cost_moves
from curbline.session import session_settings
from tests import brute_force
from tests.support import (
    NOON,
    get_operator_input_columns,
    frame,
    get_query_plan,
    read,
    make_road,
    rows,
)


def test_connected_components_of_shuffled_chain_star_and_self_loop(
    spark, any_task_size
):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2000, 2000),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(frame(spark, "a long, b long", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_shortest_distances_match_brute_force_edge_relaxation(spark, any_task_size):
    rng = random.Random(4)
    edges = [
        (node, node + rng.randrange(-4, 7), rng.uniform(0, 9))
        for node in range(60)
        for _ in range(3)
    ]
    distances_df = compute_shortest_distances(
        frame(spark, "node long", [(20,), (41,)]),
        frame(spark, "origin long, destination long, length double", edges),
    )
    assert dict(rows(distances_df)) == pytest.approx(
        brute_force.shortest_distances([20, 41], edges)
    )


def test_trips_in_skewed_tile_are_routed_across_multiple_partitions(spark, small_tasks):
    def make_node_pairs(hops: int, *columns: str):
        endpoints = "string(id) AS origin", f"string(id + {hops}) AS destination"
        return spark.range(61 - hops).selectExpr(
            *endpoints, "struct(0D x, 0D y) AS start", *columns
        )

    edges_df = make_node_pairs(1, "id AS segment", "1 AS direction", "10D AS length_m")
    routes_df = find_shortest_routes(
        make_node_pairs(3, "100D AS limit_m"), edges_df, longest_m=100
    )
    actual = rows(routes_df, "route_m", "spark_partition_id()")
    assert [length for length, _ in actual] == [30] * 58
    assert len({partition_id for _, partition_id in actual}) > 3


def test_min_cost_moves_are_optimal_regardless_of_trace_chunking(spark, any_task_size):
    def transition_cost(a: int, b: int) -> float:
        return 3 * abs(a - b)

    rng = random.Random(6)
    traces = {
        length: [
            {state: rng.uniform(0, 9) for state in rng.sample(range(5), 3)}
            for _ in range(length)
        ]
        for length in (1, 4, 5, 16, 41)
    }
    moves = [
        (
            trace_id,
            position,
            prev_state,
            state,
            cost + transition_cost(prev_state, state),
        )
        for trace_id, steps in traces.items()
        for position, step in enumerate(steps)
        for state, cost in step.items()
        for prev_state in (steps[position - 1] if position else [state])
    ]
    schema = "trace_id long, position long, before long, state long, cost double"
    best_moves = rows(find_min_cost_moves(frame(spark, schema, moves), longest=41))
    for trace_id, steps in traces.items():
        states, totals = zip(
            *(row[3:] for row in best_moves if row[0] == trace_id), strict=True
        )
        path_cost = sum(map(dict.get, steps, states)) + sum(
            transition_cost(a, b) for a, b in pairwise(states)
        )
        assert [path_cost, *totals] == pytest.approx(
            [brute_force.min_path_cost(steps, transition_cost)] * (trace_id + 1)
        )


def test_simplify_matches_douglas_peucker_regardless_of_trace_chunking(
    spark, any_task_size
):
    rng, walk = random.Random(7), [(0.0, 0.0)]
    for _ in range(130):
        walk.append(
            (walk[-1][0] + rng.randrange(-9, 15), walk[-1][1] + rng.randrange(-12, 13))
        )
    traces = {
        0: [*walk, walk[0]],
        1000: [(5.0, 5.0)] * 90,
        2000: [(1.0, 1.0)],
        3000: [(0.0, 0.0), (0.0, 15.0), (0.0, 0.0)],
    }
    points = [
        (str(first_key), NOON, first_key + i, *p)
        for first_key, trace in traces.items()
        for i, p in enumerate(trace)
    ]
    schema = "sk_d_vehicule string, horodatage_lecture timestamp, sk_f_lect long, x double, y double"
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        simplified = rows(
            simplify(split_into_traces(frame(spark, schema, points)), 15),
            "trace_id",
            "position",
        )
    assert simplified == [
        (first_key, i)
        for first_key, trace in traces.items()
        for i in brute_force.douglas_peucker(trace, 15)
    ]


@pytest.fixture
def block(spark):
    """Build collinear segments 1-3, with 2 one-way westbound and 4-6 as a detour around it."""
    streets = [
        make_road(1, (0, 0), (200, 0)),
        make_road(2, (200, 0), (400, 0), sens_cir=-1),
        make_road(3, (600, 0), (400, 0)),
        make_road(4, (200, 0), (200, 150)),
        make_road(5, (200, 150), (400, 150)),
        make_road(6, (400, 0), (400, 150)),
    ]
    return normalize_road_columns(frame(spark, "road_segments", streets))


def test_noisy_read_at_junction_matches_current_segment(spark, block):
    positions = [(120, -3), (160, -3), (197, 6), (180, 3), (140, 3)]
    reads_df = frame(
        spark,
        "plate_reads",
        [read(key, 5 * key, position) for key, position in enumerate(positions)],
    )
    assert set(rows(routes.match_traces(reads_df, block), "segment")) == {(1,)}


@pytest.mark.parametrize(
    ("seconds", "route"),
    [
        (100, [(1, 1, 1, 2), (1, 4, 1, 0), (1, 5, 1, 0), (1, 6, -1, 0), (1, 3, -1, 2)]),
        (12, [(1, 1, 1, 2), (2, 3, -1, 2)]),
    ],
)
def test_route_detours_around_one_way_street_when_time_allows(
    spark, block, seconds, route
):
    reads = [
        read(1, 0, (50, -3)),
        read(2, 10, (120, -3)),
        read(3, seconds, (480, -3)),
        read(4, 110, (550, -3)),
    ]
    steps_df = routes.reconstruct_routes(frame(spark, "plate_reads", reads), block)
    actual = rows(steps_df, "step_no", "leg_no", "segment", "direction", "read_count")
    assert [step[1:] for step in actual] == route


def make_junction_trace(spark, copies: int = 1):
    streets = [
        make_road(1, (0, 0), (50, 0), (100, 0)),
        make_road(2, (100, 0), (200, 0)),
    ]
    reads = [read(key, key, (10 + 20 * key, 3)) for key in range(10)] * copies
    return frame(spark, "plate_reads", reads), normalize_road_columns(
        frame(spark, "road_segments", streets)
    )


def test_match_traces_shuffles_reads_only_for_splitting_and_solving(spark, checkpoints):
    matched_df = routes.match_traces(*make_junction_trace(spark))
    shuffles = get_operator_input_columns(
        [get_query_plan(matched_df), *(plan for plan, _ in checkpoints)]
    )
    assert sum(bool(columns & {"sk_f_lect", "position"}) for columns in shuffles) == 2
    assert rows(matched_df, "sk_f_lect", "segment") == [
        (key, 1 + key // 5) for key in range(10)
    ]


def test_match_traces_deduplicates_reads(spark, any_task_size):
    matched_df = routes.match_traces(*make_junction_trace(spark, copies=2))
    assert rows(matched_df, "position", "segment") == [
        (n, 1 + n // 5) for n in range(10)
    ]


def test_route_directions_are_resolved_in_one_shuffle(spark, checkpoints):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        route_df = routes.reconstruct_routes(*make_junction_trace(spark))
    shuffles = get_operator_input_columns(plan for plan, _ in checkpoints)
    assert sum("state" in columns for columns in shuffles) == 1
    assert rows(route_df, "segment", "direction", "read_count") == [
        (1, 1, 5),
        (2, 1, 5),
    ]
