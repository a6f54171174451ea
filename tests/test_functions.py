from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from curbline.functions import clock, fields, points
from curbline.functions.projection import PLANE
from curbline.session import session_settings
from tests.support import frame


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on strings, preserving input order."""

    def evaluate(column_fn, *texts):
        input_df = frame(spark, "place int, text string", enumerate(texts))
        result = input_df.select(
            "place", column_fn(F.col("text")).alias("value")
        ).toArrow()
        return result.sort_by("place")["value"].to_pylist()

    return evaluate


@pytest.mark.parametrize("zone", ["UTC", "America/Montreal", "Asia/Kathmandu"])
def test_dst_overlap_instants_map_to_same_local_time(spark, apply, zone):
    def extract_local_parts(text):
        instant = clock.parse_time(text)
        return F.struct(
            clock.local_timestamp(instant),
            clock.local_date(instant),
            clock.local_hour(instant),
        )

    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        parts = apply(extract_local_parts, "2023-11-05 05:30:00", "2023-11-05T06:30:00")
    assert {tuple(part.values()) for part in parts} == {
        (datetime(2023, 11, 5, 1, 30), date(2023, 11, 5), 1)
    }


def test_dst_overlap_resolves_to_earlier_instant_and_dst_gap_shifts_forward(apply):
    instants = apply(
        lambda t: clock.wall_clock_to_utc(clock.parse_time(t)),
        "2023-11-05 01:30:00",
        "2023-03-12 02:30:00",
    )
    assert instants == [
        datetime(2023, 11, 5, 5, 30, tzinfo=UTC),
        datetime(2023, 3, 12, 7, 30, tzinfo=UTC),
    ]


def test_invalid_or_malformed_timestamps_parse_to_null(apply):
    texts = [
        "2023-02-29 10:00:00",
        "2023-11-01 24:00:00",
        "2023-11-01",
        "2023-11-01 10:00:00\n",
        None,
    ]
    assert set(apply(clock.parse_time, *texts)) == {None}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_coordinate_rounds_half_even_at_full_precision(spark, apply, ansi):
    cases = {
        "45.50000000005": Decimal("45.5"),
        "45.50000000015": Decimal("45.5000000002"),
        "-45.50000000005" + "0" * 60 + "1": Decimal("-45.5000000001"),
        "99.99999999994": Decimal("99.9999999999"),
        "99.99999999995": None,
        "-123.1": None,
        "45,5": None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(fields.parse_coordinate, *cases) == list(cases.values())


def test_normalizes_feed_fields(apply):
    assert apply(fields.infraction_flag, "O", "N", "o", None) == [1, 0, 0, 0]
    assert apply(fields.scan_side, "R", "L", "x", None) == [1, -1, 0, 0]
    assert apply(fields.vehicle_id, "007", "", None) == ["007", "0", "0"]
    assert apply(fields.clean_plate, "🚗" * 17, None, " 007") == [
        "🚗" * 15,
        "NULL",
        " 007",
    ]


def test_wkt_round_trip_preserves_double_precision(apply):
    def round_trip(text):
        return points.point_from_wkt(
            points.point_to_wkt(points.make_point(text, F.lit(1)))
        )["x"]

    assert apply(round_trip, "0.30000000000000004", "1e-9", "NaN", None) == [
        0.1 + 0.2,
        1e-9,
        None,
        None,
    ]


def test_projection_matches_reference_coordinates(spark):
    cases = [
        (-73.5, 45.5, 304800.000, 5040008.658),
        (-73.6, 45.5, 296984.975, 5040013.522),
        (-73.95, 45.4, 269570.193, 5028994.220),
        (-73.48, 45.7, 306357.462, 5062235.330),
    ]
    input_df = frame(spark, "lon double, lat double, east double, north double", cases)
    for row in PLANE.to_plane(input_df, "lon", "lat").collect():
        assert (row.x, row.y) == pytest.approx((row.east, row.north), abs=0.001)


def test_projection_round_trip_preserves_stored_precision(spark):
    grid_df = spark.range(31 * 31).selectExpr(
        "-75 + id % 31 / 10 AS lon", "44 + (id div 31) / 10 AS lat"
    )
    round_trip_df = PLANE.to_degrees(PLANE.to_plane(grid_df, "lon", "lat"), "x", "y")
    assert (
        round_trip_df.selectExpr(
            "max(greatest(abs(longitude - lon), abs(latitude - lat)))"
        ).first()[0]
        < 5e-12
    )
