"""Check queries with no SQL equivalent against brute-force implementations or invariants."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest

from curbline.functions.clock import parse_local_datetime
from curbline.queries import corrections, parking, quality, roads, sql, streams, studies
from tests import brute_force
from tests.support import assert_same_rows, run_reference_query, sample_dir


@pytest.fixture(scope="module")
def known(data_dir):
    """Return a function that runs a named reference SQL query and returns its rows as dicts."""
    return lambda name: run_reference_query(data_dir, name).to_pylist()


@pytest.fixture(scope="module")
def road_ends(known):
    return {
        road["segment"]: (
            tuple(road["first_vertex"].values()),
            tuple(road["last_vertex"].values()),
        )
        for road in known("usable_roads")
    }


@pytest.fixture(scope="module")
def roads_near(known):
    """Map each read key to its closest point on each nearby road, omitting unmatched reads."""
    by_position = defaultdict(dict)
    for edge in sorted(
        known("edge_offsets"), key=lambda e: (round(e["offset_m"], 6), e["place"])
    ):
        if edge["edition"] == "current":
            by_position[edge["lon"], edge["lat"]].setdefault(edge["segment"], edge)
    edges_by_read = {
        read["sk_f_lect"]: by_position[read["lon"], read["lat"]]
        for read in known("timed_reads")
    }
    return {key: edges for key, edges in edges_by_read.items() if edges}


def group_rows(rows: Iterable[dict], *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[c] for c in columns) if len(columns) > 1 else row[columns[0]]
        ].append(row)
    return groups


def area_under_roc(rows: list[dict], score_col: str) -> float:
    negatives = sorted(row[score_col] for row in rows if row["label"] == 0)
    ranks = [
        bisect_left(negatives, r[score_col]) + bisect_right(negatives, r[score_col])
        for r in rows
        if r["label"]
    ]
    return fmean(ranks) / 2 / len(negatives)


def test_study_area_hull(run_query, known):
    expected = {
        (request_id, vertex_no, *vertex)
        for request_id, reads in group_rows(
            known("covered_reads"), "request_id"
        ).items()
        for vertex_no, vertex in enumerate(
            brute_force.convex_hull(
                (r["longitude"], r["latitude"]) for r in reads if r["latitude"]
            ),
            1,
        )
    }
    vertices = run_query(studies.study_area_hull).to_pylist()
    assert sorted(tuple(row.values()) for row in vertices) == sorted(expected)


def test_approx_study_plates(run_query, known):
    covered = known("covered_reads")
    by_request = group_rows(covered, "request_id")
    by_project = group_rows(covered, "id_projet")
    for row in run_query(studies.approx_study_plates).to_pylist():
        request_reads = by_request[row["request_id"]]
        project_reads = by_project[row["id_projet"]]
        assert row["read_count"] == len(request_reads)
        for estimate, reads in (
            (row["request_plates"], request_reads),
            (row["project_plates"], project_reads),
        ):
            assert estimate == pytest.approx(
                len({r["plaque"] for r in reads}), rel=0.05
            )


def test_approx_offset_quantiles(run_query, known, roads_near):
    matched = group_rows(
        (r for r in known("timed_reads") if r["sk_f_lect"] in roads_near),
        "sk_d_vehicule",
    )
    result = run_query(quality.approx_offset_quantiles).to_pylist()
    assert len(result) == len(matched)
    for row in result:
        nearby = (
            roads_near[read["sk_f_lect"]].values()
            for read in matched[row["sk_d_vehicule"]]
        )
        offsets = sorted(min(edge["offset_m"] for edge in edges) for edges in nearby)
        count = len(offsets)
        assert (row["read_count"], row["beyond_cut"]) == (
            count,
            sum(m > 10 for m in offsets),
        )
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                offsets[min_rank - 1] - 0.001
                <= row[column]
                <= offsets[max_rank - 1] + 0.001
            )


def test_review_sample(run_query, known):
    eligible = [
        r | {"month": r["date_lecture"].replace(day=1)}
        for r in known("timed_reads")
        if r["latitude"]
    ]
    strata = group_rows(eligible, "sk_d_vehicule", "month")
    sample = run_query(quality.review_sample)
    sample_by_stratum = group_rows(sample.to_pylist(), "sk_d_vehicule", "month_start")
    assert sample_by_stratum.keys() == strata.keys()
    in_lower_half = []
    for stratum, rows in sample_by_stratum.items():
        keys = sorted(read["sk_f_lect"] for read in strata[stratum])
        assert sorted(row["draw_no"] for row in rows) == list(
            range(1, min(len(keys), 20) + 1)
        )
        assert len({row["sk_f_lect"] for row in rows} & set(keys)) == len(rows)
        assert {row["stratum_reads"] for row in rows} == {len(keys)}
        in_lower_half += [
            row["sk_f_lect"] < keys[len(keys) // 2] for row in rows if len(keys) > 20
        ]
    if in_lower_half:
        assert fmean(in_lower_half) == pytest.approx(
            0.5, abs=0.03 + 2 / math.sqrt(len(in_lower_half))
        )
    assert_same_rows(run_query(quality.review_sample), sample)


def test_drive_distance_from_arterials(run_query, known, road_ends):
    usable = known("usable_roads")
    edges = [
        (*road_ends[r["segment"]], r["length_m"]) for r in usable if r["sens_cir"] != -1
    ]
    edges += [
        (*road_ends[r["segment"]][::-1], r["length_m"])
        for r in usable
        if r["sens_cir"] != 1
    ]
    sources = [
        end
        for road in usable
        if road["classe"] == 3
        for end in road_ends[road["segment"]]
    ]
    inbound = brute_force.shortest_distances(sources, edges)
    outbound = brute_force.shortest_distances(
        sources, [(b, a, length_m) for a, b, length_m in edges]
    )
    junction_ids = {}
    for segment, ends in sorted(road_ends.items()):
        for road_end, junction in enumerate(ends):
            junction_ids.setdefault(junction, (segment, road_end))
    result = run_query(roads.drive_distance_from_arterials).to_pylist()
    assert sorted((row["segment"], row["road_end"]) for row in result) == sorted(
        junction_ids.values()
    )
    for row in result:
        junction = road_ends[row["segment"]][row["road_end"]]
        assert row["inbound_m"] == pytest.approx(inbound.get(junction))
        assert row["outbound_m"] == pytest.approx(outbound.get(junction))


def test_simplified_traces(run_query, known):
    expected = [
        (trace[index]["sk_f_lect"], trace[0]["sk_f_lect"], vertex_no, len(trace))
        for trace in brute_force.split_into_traces(known("located_reads"))
        for vertex_no, index in enumerate(
            brute_force.douglas_peucker([(r["x"], r["y"]) for r in trace], 15), 1
        )
    ]
    result = run_query(parking.simplified_traces).to_pylist()
    assert sorted(tuple(row.values()) for row in result) == sorted(expected)


def test_trace_map_match(run_query, known, road_ends, roads_near):
    def transition_cost(a: int, b: int) -> float:
        return 0 if a == b else 2 if set(road_ends[a]) & set(road_ends[b]) else 10

    result = group_rows(run_query(roads.trace_map_match).to_pylist(), "sk_f_lect")
    traces = brute_force.split_into_traces(
        r for r in known("timed_reads") if r["sk_f_lect"] in roads_near
    )
    assert sum(map(len, result.values())) == sum(map(len, traces))
    for trace in traces:
        keys = [read["sk_f_lect"] for read in trace]
        emission_costs = [
            {s: edge["offset_m"] ** 2 / 50 for s, edge in roads_near[key].items()}
            for key in keys
        ]
        min_cost = pytest.approx(
            brute_force.min_path_cost(emission_costs, transition_cost), abs=1e-4
        )
        path = [result[key][0]["segment"] for key in keys]
        path_cost = sum(map(dict.get, emission_costs, path)) + sum(
            transition_cost(a, b) for a, b in pairwise(path)
        )
        assert path_cost == min_cost
        assert all(result[key][0]["trace_cost"] == min_cost for key in keys)
        assert {result[key][0]["trace_id"] for key in keys} == {keys[0]}


def test_trace_snapped_positions(run_query, known, roads_near):
    result = run_query(roads.trace_snapped_positions).to_pylist()
    traces = brute_force.split_into_traces(
        r for r in known("timed_reads") if r["sk_f_lect"] in roads_near
    )
    reads = {read["sk_f_lect"]: read for trace in traces for read in trace}
    assert sorted(row["sk_f_lect"] for row in result) == sorted(reads)
    for row in result:
        read, edge = (
            reads[row["sk_f_lect"]],
            roads_near[row["sk_f_lect"]][row["segment"]],
        )
        snap_distance_m = math.hypot(
            (row["longitude"] - read["lon"]) * 78150,
            (row["latitude"] - read["lat"]) * 111130,
        )
        assert row["offset_m"] == pytest.approx(edge["offset_m"], abs=1e-5)
        assert row["distance_sur_segment"] == pytest.approx(
            edge["distance_sur_segment"], abs=0.01
        )
        assert snap_distance_m == pytest.approx(edge["offset_m"], abs=0.1)


def test_driven_route_reconstruction(run_query, known, road_ends, roads_near):
    one_way = {road["segment"]: road["sens_cir"] for road in known("usable_roads")}
    routes = group_rows(
        run_query(roads.driven_route_reconstruction).to_pylist(), "trace_id"
    )
    traces = brute_force.split_into_traces(
        r for r in known("timed_reads") if r["sk_f_lect"] in roads_near
    )
    assert len(routes) == len(traces)
    for trace in traces:
        steps = sorted(routes[trace[0]["sk_f_lect"]], key=lambda step: step["step_no"])
        assert [step["step_no"] for step in steps] == list(range(1, len(steps) + 1))
        assert sum(step["read_count"] for step in steps) == len(trace)
        assert all(one_way[step["segment"]] != -step["direction"] for step in steps)
        for a, b in pairwise(steps):
            is_connected = (
                road_ends[a["segment"]][a["direction"] == 1]
                == road_ends[b["segment"]][b["direction"] == -1]
            )
            assert b["leg_no"] == a["leg_no"] + (not is_connected)


def test_derive_parking_spaces(run_query, known):
    road_reads = {read["sk_f_lect"]: read for read in known("road_reads")}
    result = run_query(corrections.derive_parking_spaces).to_pylist()
    assert (
        len({row["sk_f_lect"] for row in result})
        == len(result)
        == len(known("timed_reads"))
    )
    assigned = [row for row in result if row["no_place_derivee"]]
    assert len(assigned) >= 0.7 * len(road_reads)
    for row in assigned:
        read = road_reads[row["sk_f_lect"]]
        assert (row["no_troncon_derive"], row["side"]) == (
            str(read["segment"]),
            read["side"],
        )
        assert abs(row["space_centre_m"] - read["distance_sur_segment"]) < 6


def test_infraction_risk_model(run_query, known):
    labelled = [
        read for read in known("timed_reads") if read["ind_infraction"] in (0, 1)
    ]
    holdout = [
        (r["sk_f_lect"], r["ind_infraction"])
        for r in labelled
        if r["date_lecture"] >= parking.TRAINING_ENDS
    ]
    scored = run_query(parking.infraction_risk_model).to_pylist()
    assert sorted((row["sk_f_lect"], row["label"]) for row in scored) == sorted(holdout)
    assert all(0 <= row["risk"] <= 1 for row in scored)
    class_counts = Counter(
        (r["date_lecture"] >= parking.TRAINING_ENDS, r["ind_infraction"])
        for r in labelled
    )
    min_class_count = min(
        class_counts[split, label] for split in (False, True) for label in (0, 1)
    )
    if min_class_count >= 150:
        assert area_under_roc(scored, "risk") >= (
            0.63 if min_class_count >= 2000 else 0.56
        )
        assert fmean(row["risk"] - row["label"] for row in scored) == pytest.approx(
            0, abs=0.02
        )


def test_plate_validity_model(run_query, known):
    registry = {
        row["id_plaque"]: row["plaque"] for row in known("apply_origin_replies")
    }
    scored = run_query(parking.plate_validity_model).to_pylist()
    assert sorted(row["id_plaque"] for row in scored) == sorted(registry)
    assert all(0 <= row["p_valid"] <= 1 for row in scored)
    assert len({(registry[r["id_plaque"]], r["p_valid"]) for r in scored}) == len(
        set(registry.values())
    )
    class_counts = Counter(row["label"] for row in scored)
    if min(class_counts[True], class_counts[False]) >= 100:
        assert area_under_roc(scored, "p_valid") >= 0.72


def test_occupancy_forecast(run_query, known):
    cutoff = parse_local_datetime(parking.TRAINING_ENDS.isoformat())
    laps = group_rows(
        (
            lap | {"later": lap["horodatage_tour"] >= cutoff}
            for lap in known("patrol_laps")
        ),
        "later",
    )
    forecast = run_query(parking.occupancy_forecast).to_pylist()
    assert sorted(row["plates"] for row in forecast) == sorted(
        lap["plates"] for lap in laps[True]
    )
    assert all(0 <= row["predicted"] < math.inf for row in forecast)
    if min(len(laps[False]), len(laps[True])) >= 1000:
        baseline = fmean(lap["plates"] for lap in laps[False])
        mse = fmean((row["predicted"] - row["plates"]) ** 2 for row in forecast)
        assert mse <= 0.85 * fmean((baseline - row["plates"]) ** 2 for row in forecast)


def test_predictive_models_meet_accuracy_thresholds_on_sample_data(spark):
    def run_on_sample(query):
        return query(spark, str(sample_dir("sf0.01"))).toArrow().to_pylist()

    risks = run_on_sample(parking.infraction_risk_model)
    assert area_under_roc(risks, "risk") >= 0.56
    assert fmean(row["risk"] - row["label"] for row in risks) == pytest.approx(
        0, abs=0.02
    )
    assert (
        area_under_roc(run_on_sample(parking.plate_validity_model), "p_valid") >= 0.72
    )

    cutoff = parse_local_datetime(parking.TRAINING_ENDS.isoformat())
    laps = run_on_sample(parking.patrol_laps)
    forecast = run_on_sample(parking.occupancy_forecast)
    baseline = fmean(lap["plates"] for lap in laps if lap["horodatage_tour"] < cutoff)
    mse = fmean((row["predicted"] - row["plates"]) ** 2 for row in forecast)
    assert mse <= 0.85 * fmean((baseline - row["plates"]) ** 2 for row in forecast)


def test_segment_profile_clusters(run_query, data_dir):
    result = run_query(parking.segment_profile_clusters).sort_by("segment")
    assert_same_rows(
        result.drop_columns(["cluster_no", "distance"]),
        run_reference_query(data_dir, "occupancy_profiles"),
    )
    if not result.num_rows:
        return
    profiles = np.column_stack(result.columns[1:5])
    labels = result["cluster_no"].to_numpy() - 1
    cluster_ids = list(dict.fromkeys(labels))
    assert cluster_ids == list(range(min(3, len(np.unique(profiles, axis=0)))))
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert result["distance"].to_pylist() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    assert (assigned_distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_stream_ingest(run_query, data_dir, known):
    result = run_query(streams.stream_ingest)
    assert_same_rows(
        result.drop_columns("sk_f_lect"),
        run_reference_query(data_dir, "new_folder_reads"),
    )
    last_key = known("stored_marks")[0]["last_key"]
    assert (
        len({key for key in result["sk_f_lect"].to_pylist() if key > last_key})
        == result.num_rows
    )


def test_stream_new_plates(run_query, data_dir, known):
    result = run_query(streams.stream_new_plates)
    assert_same_rows(
        result.drop_columns("id_plaque"),
        run_reference_query(data_dir, "unregistered_feed_plates"),
    )
    last_id = max(
        (row["id_plaque"] for row in known("apply_origin_replies")), default=0
    )
    assert (
        len({key for key in result["id_plaque"].to_pylist() if key > last_id})
        == result.num_rows
    )
