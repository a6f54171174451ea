from datetime import date, timedelta
from unittest.mock import Mock
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from curbline import tuning
from curbline.analytics import patrols
from curbline.operators.checks import IntegrityError
from curbline.operators.road_match import RoadIndex
from curbline.operators.roads import normalize_road_columns
from curbline.plans import corrections, ingest
from curbline.plans.corrections import SideSwap
from curbline.plans.matching import MatchRules, Period, build_matched_reads
from curbline.queries.corrections import (
    SWAPPED_VEHICLE,
    correction_resume,
    detected_swap_correction,
)
from curbline.session import session_settings
from tests.support import (
    NOON,
    get_operator_input_columns,
    frame,
    make_point,
    get_query_plan,
    read,
    record,
    make_road,
    rows,
)

pytestmark = pytest.mark.usefixtures("plain_session")

SECONDS_PER_DAY = 86_400


def period(start_seconds: int, end_seconds: int) -> Period:
    return Period(
        NOON + timedelta(seconds=start_seconds), NOON + timedelta(seconds=end_seconds)
    )


def get_north_offsets_m(warehouse) -> list[int]:
    """Return each stored read's offset north of the street in meters, ordered by key."""
    stored = rows(
        warehouse.reads().read(), "sk_f_lect", "double(latitude)", "geom_point.y"
    )
    assert all(latitude == y for _, latitude, y in stored)
    return [round((latitude - 45.5) * 111_130) for _, latitude, _ in stored]


@pytest.fixture
def street(spark):
    return frame(spark, "road_segments", [make_road(1, (0, 0), (200, 0))])


def test_correction_mirrors_only_target_vehicle_reads_strictly_within_period_once(
    spark, warehouse, street
):
    reads = [
        read(1, 0, (50, 4)),
        read(2, 10, (50, 4)),
        read(3, 100, (50, 4)),
        read(4, 10, (50, 4), sk_d_vehicule="other"),
        read(5, 10, (50, 11)),
        read(6, 10, (0, 0)),
    ]
    warehouse.reads().append(frame(spark, "plate_reads", reads))
    before_df = warehouse.reads().read()

    corrections.stage_side_correction(
        warehouse, street, SideSwap("car", period(0, 100))
    )
    assert get_north_offsets_m(warehouse) == [4, 4, 4, 4, 11, 0]
    assert rows(warehouse.matched_reads().read(), "sk_f_lect") == [
        (2,),
        (3,),
        (4,),
        (6,),
    ]

    assert (
        corrections.correct_side_of_street(
            warehouse, street, SideSwap("car", period(0, 100))
        )
        == 2
    )
    assert get_north_offsets_m(warehouse) == [4, -4, 4, 4, 11, 0]

    assert (
        corrections.correct_side_of_street(
            warehouse, street, SideSwap("car", period(5, 200))
        )
        == 1
    )
    assert get_north_offsets_m(warehouse) == [4, -4, -4, 4, 11, 0]

    after_df = warehouse.reads().read()
    position_columns = ("longitude", "latitude", "geom_point")
    assert rows(after_df.drop(*position_columns)) == rows(
        before_df.drop(*position_columns)
    )
    assert rows(after_df.where("sk_f_lect = 6")) == rows(
        before_df.where("sk_f_lect = 6")
    )
    assert warehouse.roads().read().columns[0] == "segment"


def test_correction_prunes_partitions_outside_period(
    spark, warehouse, street, partitions_read
):
    reads = [
        read(month, 31 * SECONDS_PER_DAY * month, (50, 4)) for month in range(-2, 4)
    ]
    misdated = read(9, SECONDS_PER_DAY, (50, 4), date_lecture=date(2022, 2, 2))
    warehouse.reads().append(frame(spark, "plate_reads", [*reads, misdated]))

    corrections.correct_side_of_street(
        warehouse, street, SideSwap("car", period(-1, 3 * SECONDS_PER_DAY))
    )

    match_partitions, rewrite_partitions = partitions_read("reads")
    assert match_partitions == rewrite_partitions == {"2023-06-01", "2022-02-01"}
    assert get_north_offsets_m(warehouse) == [4, 4, -4, 4, 4, 4, -4]


def test_matched_reads_are_sorted_by_key_and_boundary_is_saved(
    spark, warehouse, street
):
    corners = [(10, -4), (190, -4), (190, 4), (10, 4)]
    positions = [*corners, *((20 + n, n % 3) for n in range(96)), None]
    reads = [
        read(37 * n % 101, n + 1, position) for n, position in enumerate(positions)
    ]
    reads_df = frame(spark, "plate_reads", reads)
    build_matched_reads(
        warehouse, reads_df, normalize_road_columns(street), period(0, 200)
    )

    files = sorted(warehouse.matched_reads().read().inputFiles())
    keys_per_file = [
        pq.read_table(unquote(urlparse(file).path))["sk_f_lect"] for file in files
    ]
    assert [key.as_py() for file_keys in keys_per_file for key in file_keys] == sorted(
        row["sk_f_lect"] for row in reads[:-1]
    )
    boundary_df = warehouse.table("study_boundaries").read()
    assert rows(boundary_df, "double(longitude)", "double(latitude)") == sorted(
        tuple(make_point(*corner).values()) for corner in corners
    )


def test_detects_swap_from_left_side_reads_and_mirrors_only_that_period(
    spark, warehouse, street
):
    north_offsets = [-4] * 10 + [4] * 12 + [-4] + [4] * 12 + [-4] * 10
    eastbound = [
        read(n, n, (10 + 4 * n, north)) for n, north in enumerate(north_offsets)
    ]
    westbound = [
        read(100 + n, n, (190 - 4 * n, 4), sk_d_vehicule="sound") for n in range(30)
    ]
    warehouse.reads().append(frame(spark, "plate_reads", eastbound + westbound))
    roads_df = normalize_road_columns(street)

    swaps_df = patrols.find_swapped_side_periods(
        patrols.add_read_side(warehouse.reads().read(), roads_df)
    )
    actual = rows(
        swaps_df, "sk_d_vehicule", "first_key", "last_key", "read_count", "score"
    )
    assert actual == [("car", 10, 34, 25, 23)]

    assert corrections.correct_detected_swaps(warehouse, roads_df, swaps_df) == 25
    assert get_north_offsets_m(warehouse) == [-4] * 22 + [4] + [-4] * 22 + [4] * 30


def test_cached_matches_are_reused_only_for_same_period_and_input(
    spark, warehouse, street
):
    roads_df = normalize_road_columns(street)
    reads_df = frame(
        spark, "plate_reads", [read(1, 10, (50, 4)), read(2, 150, (60, 4))]
    )
    moved_df = frame(spark, "plate_reads", [read(1, 10, (70, 4))])
    runs = [
        (reads_df, period(0, 100)),
        (reads_df, period(0, 200)),
        (reads_df, period(0, 100)),
        (moved_df, period(0, 100)),
    ]
    outcomes = []
    for input_df, match_period in runs:
        reused = build_matched_reads(warehouse, input_df, roads_df, match_period)
        outcomes.append(
            (
                reused,
                rows(warehouse.matched_reads().read(), "round(distance_sur_segment)"),
            )
        )
    assert outcomes == [
        (False, [(50,)]),
        (False, [(50,), (60,)]),
        (True, [(50,)]),
        (False, [(70,)]),
    ]


def test_correction_after_reload_mirrors_exactly_once(spark, warehouse, street):
    point = make_point(50, 4)
    feed_df = frame(
        spark,
        "patrol_feed",
        [
            record(
                1,
                "2023-06-01 16:00:10",
                longitude=str(point["x"]),
                latitude=str(point["y"]),
            )
        ],
    )
    for _ in range(2):
        ingest.reload(warehouse, feed_df)
        assert warehouse.matched_reads().is_empty
        corrections.correct_side_of_street(
            warehouse, street, SideSwap("car", period(0, 100))
        )
        assert get_north_offsets_m(warehouse) == [-4]


def test_position_fixes_update_geometry_and_report_rejects(spark, warehouse):
    warehouse.reads().append(frame(spark, "plate_reads", [read(1), read(2)]))
    fixes = [
        (1, 1, "POINT (-73.5 45.5009)", NOON),
        (2, 1, "POINT EMPTY", NOON),
        (3, 7, "POINT (1 2)", NOON),
    ]
    corrections.apply_position_fixes(warehouse, frame(spark, "position_fixes", fixes))
    assert get_north_offsets_m(warehouse) == [100, 0]
    rejected = rows(warehouse.table("rejected_fixes").read(), "fix_id", "problem")
    assert rejected == [(2, "unsound point"), (3, "unknown read")]


def test_derive_spaces_clusters_parked_positions_and_is_idempotent(
    spark, warehouse, street
):
    spaces = {
        "R1": (10, -4),
        "R2": (16, -4),
        "R3": (22, -4),
        "R4": (80, -4),
        "L1": (16, 4),
    }
    jitter = (-1.4, -0.6, -0.2, 0.1, 0.5, 1.3)
    parked = [
        (name, (east + dx, north))
        for name, (east, north) in spaces.items()
        for dx in jitter
    ]
    parked.append((None, (150, -4)))
    warehouse.reads().append(
        frame(
            spark,
            "plate_reads",
            [read(k, at=position) for k, (_, position) in enumerate(parked)],
        )
    )
    updated_counts = [
        corrections.derive_spaces(warehouse, normalize_road_columns(street))
        for _ in range(2)
    ]
    assert updated_counts == [len(parked), 0]
    derived = rows(
        warehouse.reads().read(), "sk_f_lect", "no_troncon_derive", "no_place_derivee"
    )
    assert derived == [(key, "1", name) for key, (name, _) in enumerate(parked)]


@pytest.fixture
def two_patrols(spark, warehouse):
    """Store two eastbound patrols: "car" with left-side reads and "other" with right-side reads."""
    left = [read(key, 1 + key, (5 + 10 * (key // 2), 4)) for key in range(30)]
    right = [
        read(30 + n, 1 + n, (5 + 10 * (n // 2), -5), sk_d_vehicule="other")
        for n in range(30)
    ]
    warehouse.reads().append(frame(spark, "plate_reads", left + right))


@pytest.fixture
def vehicles_shuffled(monkeypatch):
    """Record the vehicles whose full read rows are range-repartitioned into storage order."""
    vehicles = set()
    original_repartition = DataFrame.repartitionByRange

    def spy_on_repartition(df, *args):
        if "geom_point" in df.columns:
            vehicles.update(
                vehicle for (vehicle,) in rows(df, "sk_d_vehicule") if vehicle
            )
        return original_repartition(df, *args)

    monkeypatch.setattr(DataFrame, "repartitionByRange", spy_on_repartition)
    return vehicles


def test_large_correction_shuffles_only_target_vehicle_and_rerun_skips_road_index(
    warehouse, street, two_patrols, small_broadcasts, vehicles_shuffled, monkeypatch
):
    swap = SideSwap("car", period(0, 100))
    assert corrections.correct_side_of_street(warehouse, street, swap) == 30
    assert vehicles_shuffled == {"car"}
    monkeypatch.setattr(RoadIndex, "build", Mock(side_effect=AssertionError))
    assert corrections.correct_side_of_street(warehouse, street, swap) == 0
    assert get_north_offsets_m(warehouse) == [-4] * 30 + [-5] * 30


def test_large_detected_swap_correction_shuffles_only_affected_vehicles(
    warehouse, street, two_patrols, small_broadcasts, vehicles_shuffled
):
    roads_df = normalize_road_columns(street)
    swaps_df = patrols.find_swapped_side_periods(
        patrols.add_read_side(warehouse.reads().read(), roads_df)
    )
    assert corrections.correct_detected_swaps(warehouse, roads_df, swaps_df) == 30
    assert vehicles_shuffled == {"car"}
    assert get_north_offsets_m(warehouse) == [-4] * 30 + [-5] * 30


def test_build_matched_reads_shuffles_full_rows_once(
    warehouse, street, two_patrols, small_broadcasts, checkpoints, writes
):
    build_matched_reads(
        warehouse,
        warehouse.reads().read(),
        normalize_road_columns(street),
        period(0, 100),
    )
    shuffles = get_operator_input_columns([*writes, *(plan for plan, _ in checkpoints)])
    assert sum("foot_x" in columns for columns in shuffles) == 1
    assert rows(
        warehouse.matched_reads().read(), "sk_f_lect", "tour", "id_tour", "direction"
    ) == [(key, 1, 1 + key // 30, 1) for key in range(60)]


def test_derive_spaces_shuffles_stored_reads_once(
    warehouse, street, two_patrols, small_broadcasts, writes
):
    assert corrections.derive_spaces(warehouse, normalize_road_columns(street)) == 60
    assert (
        sum("plaque" in columns for columns in get_operator_input_columns(writes)) == 1
    )
    assert rows(warehouse.reads().read(), "sk_f_lect", "no_place_derivee") == [
        (key, f"{'LR'[key // 30]}{key % 30 // 2 + 1}") for key in range(60)
    ]


def test_derive_segments_shuffles_stored_reads_once(
    warehouse, street, two_patrols, small_broadcasts, writes
):
    sides_df = corrections.derive_segments(warehouse, normalize_road_columns(street))
    assert (
        sum("plaque" in columns for columns in get_operator_input_columns(writes)) == 1
    )
    assert rows(sides_df) == [(key, 1 if key >= 30 else -1) for key in range(60)]
    assert rows(warehouse.reads().read(), "no_troncon_derive") == [("1",)] * 60


def test_swap_detection_and_correction_share_one_road_index(
    spark, warehouse, street, two_patrols, tmp_path, monkeypatch
):
    warehouse.reads().read().write.parquet(f"{tmp_path}/plate_reads.parquet")
    street.write.parquet(f"{tmp_path}/road_segments.parquet")
    monkeypatch.setattr(RoadIndex, "build", build_spy := Mock(wraps=RoadIndex.build))
    mirrored_df = detected_swap_correction(spark, str(tmp_path))
    assert rows(mirrored_df, "sk_f_lect", "latitude < 45.5") == [
        (key, True) for key in range(30)
    ]
    assert build_spy.call_count == 1


def test_add_read_side_reuses_lap_assignment_shuffle(
    warehouse, street, two_patrols, spark, checkpoints
):
    settings = {
        tuning.BROADCAST_BYTES: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        sides_df = patrols.add_read_side(
            warehouse.reads().read(), normalize_road_columns(street)
        ).checkpoint()
    assert (
        sum(
            "side" in columns
            for columns in get_operator_input_columns(plan for plan, _ in checkpoints)
        )
        == 1
    )
    assert rows(sides_df, "sk_f_lect", "hand") == [
        (key, 1 if key >= 30 else -1) for key in range(60)
    ]


def test_correction_avoids_shuffle_when_new_coordinates_fit_broadcast_threshold(
    spark, warehouse, street, two_patrols, vehicles_shuffled
):
    original_positions = rows(
        warehouse.reads().read(), "sk_f_lect", "longitude", "latitude"
    )
    swap = SideSwap("car", period(0, 100))
    with session_settings(spark, {tuning.BROADCAST_BYTES: "1500"}):
        assert corrections.correct_side_of_street(warehouse, street, swap) == 30
    assert vehicles_shuffled == set()
    assert get_north_offsets_m(warehouse) == [-4] * 30 + [-5] * 30
    audit_columns = (
        "sk_f_lect",
        "recorded_longitude",
        "recorded_latitude",
        "mirrored_by",
    )
    assert rows(warehouse.reads().read(audit=True), *audit_columns) == [
        *((*position, swap.label) for position in original_positions[:30]),
        *((key, None, None, None) for key in range(30, 60)),
    ]


def test_resumed_correction_shares_one_road_index_across_periods(
    spark, street, tmp_path, monkeypatch
):
    reads = [
        read(key, days * SECONDS_PER_DAY, (50, 4), sk_d_vehicule=SWAPPED_VEHICLE)
        for key, days in enumerate((0, 138, 150))
    ]
    frame(spark, "plate_reads", reads).write.parquet(f"{tmp_path}/plate_reads.parquet")
    street.write.parquet(f"{tmp_path}/road_segments.parquet")
    monkeypatch.setattr(RoadIndex, "build", build_spy := Mock(wraps=RoadIndex.build))
    corrected_df = correction_resume(spark, str(tmp_path))
    assert rows(corrected_df, "sk_f_lect", "corrected_in", "latitude < 45.5") == [
        (0, 1, True),
        (1, 2, True),
        (2, None, False),
    ]
    assert build_spy.call_count == 1


def test_rerunning_completed_correction_restores_matches_without_checkpointing(
    spark, warehouse, street, checkpoints, partitions_read
):
    reads = [
        read(1, 10, (50, 4)),
        read(2, 10, (50, 11)),
        read(3, 10, None),
        read(3, 10, None),
    ]
    warehouse.reads().append(frame(spark, "plate_reads", reads))
    matching_swap = SideSwap("car", period(0, 100))
    empty_swap = SideSwap("car", period(9 * SECONDS_PER_DAY, 10 * SECONDS_PER_DAY))
    mirrored_counts = [
        corrections.correct_side_of_street(warehouse, street, swap)
        for swap in (matching_swap, empty_swap)
    ]
    assert mirrored_counts == [1, 0] and warehouse.matched_reads().is_empty
    checkpoint_count = len(checkpoints)
    scan_count = len(partitions_read("reads"))

    for swap in (empty_swap, matching_swap):
        assert corrections.correct_side_of_street(warehouse, street, swap) == 0

    assert (len(checkpoints), len(partitions_read("reads"))) == (
        checkpoint_count,
        scan_count + 1,
    )
    assert rows(warehouse.matched_reads().read(), "sk_f_lect") == [(1,)]


def test_completed_correction_reruns_when_reads_roads_or_rules_change(
    spark, warehouse, street
):
    def run_correction(roads_df, rules=MatchRules()):
        swap = SideSwap("car", period(0, 100))
        return corrections.correct_side_of_street(warehouse, roads_df, swap, rules)

    reads = [read(1, 10, (50, 4)), read(2, 10, (50, 11)), read(3, 10, (300, 4))]
    warehouse.reads().append(frame(spark, "plate_reads", reads))
    uncorrected_version = warehouse.reads().number
    assert run_correction(street) == 1
    warehouse.reads().restore(uncorrected_version)
    assert run_correction(street) == 1
    warehouse.reads().append(frame(spark, "plate_reads", [read(4, 20, (60, 5))]))
    assert run_correction(street) == 1
    extended_road_df = frame(spark, "road_segments", [make_road(1, (0, 0), (400, 0))])
    assert run_correction(extended_road_df) == 1
    assert run_correction(extended_road_df, MatchRules(distance_m=12)) == 1
    assert get_north_offsets_m(warehouse) == [-4, -11, -4, -5]


def test_matched_reads_validation_avoids_full_scan_and_extra_sort(
    spark, warehouse, street, writes, monkeypatch
):
    reads_df = frame(
        spark, "plate_reads", [read(1, 10, (50, 4)), read(2, 150, (60, 4))]
    )
    plans, original_first = [], DataFrame.first
    monkeypatch.setattr(
        DataFrame,
        "first",
        lambda df: plans.append(get_query_plan(df)) or original_first(df),
    )
    build_matched_reads(
        warehouse, reads_df, normalize_road_columns(street), period(0, 200)
    )
    (scan_plan,) = (plan for plan in plans if "Scan parquet" in plan)
    assert "GreaterThanOrEqual(id_tour,2)" in scan_plan and "sk_f_lect" not in scan_plan
    for operator in ("Exchange", "Sort"):
        assert (
            sum(
                "foot_x" in columns
                for columns in get_operator_input_columns(writes, operator)
            )
            == 1
        )
    assert rows(warehouse.matched_reads().read(), "sk_f_lect", "id_tour") == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize(
    ("odd", "problem"),
    [
        ({"sk_f_lect": 2}, "2 matched reads have only 1 different keys"),
        ({"sk_f_lect": None}, "2 matched reads have only 1 different keys"),
        ({"sk_d_vehicule": None}, "1 laps are numbered up to 2"),
    ],
)
def test_rejects_matched_reads_with_duplicate_key_null_key_or_missing_lap(
    spark, warehouse, street, odd, problem
):
    reads_df = frame(
        spark, "plate_reads", [read(1, 10, (50, 4), **odd), read(2, 150, (60, 4))]
    )
    with pytest.raises(IntegrityError, match=problem):
        build_matched_reads(
            warehouse, reads_df, normalize_road_columns(street), period(0, 200)
        )
    assert warehouse.matched_reads().is_empty
