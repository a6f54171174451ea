import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from curbline import tuning
from curbline.functions.projection import PLANE, located_on_plane, with_plane_position
from curbline.operators import road_match
from curbline.operators.laps import build_laps, with_directions
from curbline.operators.road_match import (
    RoadIndex,
    locate_on_own_road,
    match_reads,
    reads_on_roads,
)
from curbline.operators.roads import interpolate, normalize_road_columns
from curbline.session import session_settings
from curbline.sources.dataset import load
from tests.brute_force import distance_to_segment
from tests.support import (
    get_operator_input_columns,
    frame,
    make_point,
    get_query_plan,
    read,
    make_road,
    rows,
)

L_SHAPED_ROAD = make_road(1, (0, 0), (100, 0), (100, 100))


def network(spark, *roads):
    return normalize_road_columns(frame(spark, "road_segments", roads))


def test_position_offset_and_side_on_l_shaped_road(spark):
    cases = {
        (40, 30): (30, 0.2, -1),
        (130, 50): (30, 0.75, 1),
        (-18, -24): (30, 0, 1),
        (0, 0): (0, 0, 0),
    }
    reads = frame(
        spark,
        "plate_reads",
        [read(key, at=point) for key, point in enumerate([*cases, (40, -51), None])],
    )
    matched = rows(
        match_reads(reads, network(spark, L_SHAPED_ROAD)),
        "sk_f_lect",
        "offset_m",
        "fraction",
        "side",
    )
    for row, expected in zip(
        matched, [*cases.values(), (None,) * 3, (None,) * 3], strict=True
    ):
        assert row[1:] == pytest.approx(expected, abs=0.01)


def test_ties_between_duplicate_geometries_resolve_to_lowest_id(spark):
    duplicates = [
        make_road(key, *[(0, 0), (90, 40)][:: 1 if key % 2 else -1])
        for key in range(40, 2, -1)
    ]
    reads = frame(
        spark, "plate_reads", [read(key, at=(key, 3 + key / 2)) for key in range(80)]
    )
    assert set(rows(match_reads(reads, network(spark, *duplicates)), "segment")) == {
        (3,)
    }


@pytest.mark.parametrize(
    ("radius", "edges_per_page"), [(10, 1024), (50, 1024), (50, 8)]
)
def test_grid_index_matches_brute_force_search(
    spark, any_task_size, radius, edges_per_page
):
    rng = random.Random(5)

    def random_point(extent):
        return rng.uniform(-extent, extent), rng.uniform(-extent, extent)

    random_roads = [
        make_road(key, *(random_point(150) for _ in range(4))) for key in range(12)
    ]
    roads = network(
        spark,
        *random_roads,
        make_road(20, (0, -9000), (0, 9000)),
        make_road(21, (-8000, -7000), (8000, 7300))
    )
    reads = frame(
        spark, "plate_reads", [read(key, at=random_point(260)) for key in range(500)]
    )
    points = with_plane_position(reads).select("sk_f_lect", "x", "y")
    vertices = PLANE.to_plane(
        roads.select("segment", F.posexplode("vertices")), "col.x", "col.y"
    )
    edges = [
        (a, b)
        for a, b in pairwise(rows(vertices, "segment", "pos", "x", "y"))
        if a[0] == b[0]
    ]

    index = RoadIndex.build(roads, radius, edges_per_page=edges_per_page)
    result = rows(
        index.nearest(points, ["sk_f_lect"], "left"), "x", "y", "offset_m", "segment"
    )

    assert len(result) == 500
    for x, y, *match in result:
        closest = min(
            (distance_to_segment((x, y), a[2:], b[2:]), a[0]) for a, b in edges
        )
        assert match == pytest.approx(
            closest if closest[0] <= radius else (None, None), abs=1e-6
        )


def test_interpolate_inverts_locate_on_own_road(spark):
    roads = network(spark, L_SHAPED_ROAD, make_road(2, (0, 1), (500, 60)))
    reads = frame(spark, "plate_reads", [read(1, at=(400, 50)), read(9, at=(400, 50))])
    assigned = located_on_plane(reads).selectExpr(
        "sk_f_lect", "x", "y", "sk_f_lect AS segment"
    )
    snapped = interpolate(locate_on_own_road(assigned, roads, ["sk_f_lect"]), roads)
    matched_row, unmatched_row = rows(snapped, "sk_f_lect", "longitude", "latitude")
    assert matched_row[1:] == pytest.approx(
        tuple(make_point(100, 50).values()), abs=2e-7
    )
    assert unmatched_row == (9, None, None)


def test_laps_split_on_gaps_over_two_minutes_and_include_direction(spark):
    observations = [(0, 5), (120, 20), (241, 20), (250, 5), (900, 50)]
    reads = [
        read(key, seconds, (east, 3))
        for key, (seconds, east) in enumerate(observations)
    ]
    off_road_read_in_gap = read(9, 180, (20, 11))
    laps = build_laps(
        frame(spark, "plate_reads", [*reads, off_road_read_in_gap]),
        network(spark, L_SHAPED_ROAD),
    )
    assert rows(laps, "tour", "read_count", "direction") == [
        (1, 2, 1),
        (2, 2, -1),
        (3, 1, 0),
    ]


def test_matching_avoids_shuffle_and_prunes_unused_columns(spark, data_dir):
    matched = reads_on_roads(
        load(spark, data_dir, "plate_reads"), network(spark, L_SHAPED_ROAD)
    )
    plan = get_query_plan(
        matched.where("sk_d_vehicule = 'car'").select("sk_f_lect", "segment")
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert "EqualTo(sk_d_vehicule,car)" in plan and "plaque" not in plan


def test_only_reads_in_dense_cells_are_shuffled(spark, monkeypatch):
    dense_road = make_road(2, *((500 + n % 7, 500 + n / 100) for n in range(1100)))
    reads = [read(key, at=(key, 3)) for key in range(50)] + [read(99, at=(503, 505))]
    shuffled = []
    original_choose = road_match._choose_among_rows
    monkeypatch.setattr(
        road_match,
        "_choose_among_rows",
        lambda edges, *args: shuffled.append(edges) or original_choose(edges, *args),
    )
    matched = match_reads(
        frame(spark, "plate_reads", reads), network(spark, L_SHAPED_ROAD, dense_road)
    )
    assert get_query_plan(matched).count("hashpartitioning") == 1
    assert [set(rows(edges, "sk_f_lect")) for edges in shuffled] == [{(99,)}]
    assert rows(matched, "sk_f_lect", "segment") == [
        *((key, 1) for key in range(50)),
        (99, 2),
    ]


@pytest.mark.parametrize("edges_per_page", [1024, 8])
def test_nearby_returns_each_road_once_with_minimum_offset(spark, edges_per_page):
    roads = network(
        spark, L_SHAPED_ROAD, make_road(2, *((east, 20) for east in range(60)))
    )
    reads = frame(spark, "plate_reads", [read(1, at=(55, 4)), read(2, at=(55, -51))])
    index = RoadIndex.build(
        roads, 50, False, edges_per_page, cell_m=100, carried=["classe"]
    )
    result = index.nearby(located_on_plane(reads), ["sk_f_lect"])
    assert rows(
        result, "sk_f_lect", "roads.segment", "roads.classe", "roads.offset_m"
    ) == [(1, [1, 2], [1, 1], pytest.approx([4, 16], abs=0.01))]


@pytest.mark.parametrize(("edges", "shuffles"), [(2, 0), (20, 0), (1100, 1)])
def test_locate_shuffles_points_only_for_roads_with_many_edges(spark, edges, shuffles):
    road = make_road(1, *((200 * n / edges, 0) for n in range(edges + 1)))
    reads = frame(
        spark, "plate_reads", [read(east, at=(east, 80)) for east in (5, 195)]
    )
    assigned = located_on_plane(reads).selectExpr(
        "sk_f_lect", "x", "y", "1L AS segment"
    )
    located = locate_on_own_road(assigned, network(spark, road), ["sk_f_lect"])
    assert get_query_plan(located).count("hashpartitioning") == shuffles
    assert rows(located, "round(distance_sur_segment)", "round(offset_m)") == [
        (5, 80),
        (195, 80),
    ]


def test_large_index_join_shuffles_reads_without_reshuffling_index(
    spark, small_broadcasts
):
    roads = network(
        spark, *(make_road(n, (0, 30 * n), (100, 30 * n)) for n in range(25))
    )
    reads = frame(
        spark, "plate_reads", [read(n, at=(50, 30 * n + 4)) for n in range(25)]
    )
    with session_settings(spark, {tuning.TASK_ROWS: "40"}):
        matched = reads_on_roads(reads, roads)
    assert [
        "_near" in columns
        for columns in get_operator_input_columns([get_query_plan(matched)])
    ] == [False]
    assert rows(matched, "sk_f_lect", "segment") == [(n, n) for n in range(25)]


def test_rejects_index_with_mismatched_radius(spark):
    index = RoadIndex.build(network(spark, L_SHAPED_ROAD), 50)
    with pytest.raises(ValueError, match="indexed for 50 m, not for 10 m"):
        reads_on_roads(frame(spark, "plate_reads", [read(1)]), index)


def test_assigns_lap_direction_to_every_read_including_duplicates(spark, any_task_size):
    laps = [([5, 90, 20], 1), ([70], 0), ([60, 0, 40], -1), ([9, 50, 9.0005], 0)] * 3
    laps.insert(5, (range(100, 0, -1), -1))
    reads = [
        ("car", 1, 1000 * lap + step, float(position_m), direction)
        for lap, (positions, direction) in enumerate([*laps, ([1, 2], 1)])
        for step, position_m in enumerate(positions)
    ]
    schema = """sk_d_vehicule string, segment long, sk_f_lect long,
        distance_sur_segment double, wanted int"""
    matched = frame(spark, schema, reads * 2).withColumn(
        "horodatage_lecture", F.timestamp_seconds("sk_f_lect")
    )
    result = rows(with_directions(matched), "sk_f_lect", "direction")
    assert result == rows(matched, "sk_f_lect", "wanted")
