import math
import random
from decimal import Decimal
from itertools import combinations

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from curbline.operators.density import cluster_by_density
from curbline.operators.hull import compute_convex_hulls
from curbline.operators.proximity import find_nearby_groups, join_within_radius
from tests import brute_force
from tests.support import frame, rows

COORDINATE_RESOLUTION = Decimal("1e-10")
MAX_COORDINATE_UNITS = 10**12 - 1
COORDINATES = st.integers(-3, 3) | st.integers(
    -MAX_COORDINATE_UNITS, MAX_COORDINATE_UNITS
)
POINT_CLOUDS = st.lists(
    st.lists(st.tuples(COORDINATES, COORDINATES), max_size=25), min_size=8, max_size=20
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(POINT_CLOUDS)
@example(
    [
        [(0, 0), (2, 0), (2, 2), (0, 2), (1, 1), (1, 0)],
        [(5, 5), (5, 5)],
        [(0, 0), (1, 1), (3, 3)],
        [
            (0, 0),
            (MAX_COORDINATE_UNITS, MAX_COORDINATE_UNITS - 1),
            (MAX_COORDINATE_UNITS - 1, MAX_COORDINATE_UNITS - 2),
        ],
    ]
)
def test_convex_hulls_match_gift_wrapping_algorithm(spark, clouds):
    points = [
        (group, x * COORDINATE_RESOLUTION, y * COORDINATE_RESOLUTION)
        for group, cloud in enumerate(clouds)
        for x, y in cloud
    ]
    points_df = frame(
        spark, "area long, longitude decimal(12,10), latitude decimal(12,10)", points
    )
    assert rows(compute_convex_hulls(points_df.repartition(5), "area")) == [
        (group, vertex_no, x * COORDINATE_RESOLUTION, y * COORDINATE_RESOLUTION)
        for group, cloud in enumerate(clouds)
        for vertex_no, (x, y) in enumerate(brute_force.convex_hull(cloud), 1)
    ]


def test_radius_join_returns_each_pair_once_and_includes_boundary(spark, any_task_size):
    points = [(float(x), float(y)) for x in range(-12, 12) for y in range(-4, 4)]
    points_df = frame(spark, "x double, y double", points)
    expected = sorted((*a, *b) for a in points for b in points if math.dist(a, b) <= 5)
    assert (
        rows(
            join_within_radius(points_df, points_df, 5),
            "x",
            "y",
            "centre.x",
            "centre.y",
        )
        == expected
    )


def test_large_groups_with_overlapping_bounding_boxes_use_exact_distance(spark):
    offsets = {1: 0, 2: 7.2, 3: 14.2}
    diagonals = {
        g: [(offset + step / 20, step / 20) for step in range(200)]
        for g, offset in offsets.items()
    }
    points_df = frame(
        spark,
        "group long, x double, y double",
        [(g, *p) for g, line in diagonals.items() for p in line],
    )
    pairs_df = frame(spark, "a long, b long", combinations([*offsets, 4], 2))
    assert rows(find_nearby_groups(points_df, pairs_df, 5)) == [(2, 3)]


def test_large_group_is_pruned_before_comparison_with_small_group(spark):
    ring = [(1, 20 * math.cos(angle), 20 * math.sin(angle)) for angle in range(12_000)]
    points_df = frame(
        spark, "group long, x double, y double", [*ring, (2, 14.9, 0.0), (3, 0.0, 15.1)]
    )
    pairs_df = frame(spark, "a long, b long", [(1, 2), (1, 3)])
    assert rows(find_nearby_groups(points_df, pairs_df, 5)) == [(1, 3)]


def test_density_clusters_match_reference_dbscan(spark, any_task_size):
    rng = random.Random(8)
    sparse_points = [
        (rng.uniform(-150, 150), rng.uniform(-150, 150)) for _ in range(350)
    ]
    dense_points = [(rng.gauss(300, 6), rng.gauss(0, 6)) for _ in range(200)] + [
        (500.0, 0.0)
    ] * 5
    points = dict(enumerate(sparse_points + dense_points + [(600.0, 0.0)] * 4))
    points_df = frame(
        spark, "key long, x double, y double", [(k, *p) for k, p in points.items()]
    )
    assert rows(cluster_by_density(points_df, "key", 15, 5)) == brute_force.dbscan(
        points, 15, 5
    )
