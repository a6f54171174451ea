"""Construction, validation and well-known text (WKT) conversion of `struct<x, y>` points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions.fields import PLAIN_DECIMAL, parse_coordinate

# Bounding box of the patrolled region in degrees; positions outside it are GPS errors.
LATITUDE_BOUNDS = (44, 47)
LONGITUDE_BOUNDS = (-75, -72)

_PLAIN_POINT_PATTERN = (
    rf"^ *(?i:POINT) *\( *({PLAIN_DECIMAL}) +({PLAIN_DECIMAL}) *\) *\z"
)


def make_point(longitude: Column, latitude: Column) -> Column:
    return F.struct(
        longitude.cast("double").alias("x"), latitude.cast("double").alias("y")
    )


def make_read_point() -> Column:
    """Build the `geom_point` value from a read's coordinates."""
    return make_point(F.col("longitude"), F.col("latitude"))


def has_fix() -> Column:
    """Return false for reads without a GPS fix, which the equipment reports as latitude 0."""
    return F.col("latitude") != 0


def in_region(longitude: Column, latitude: Column) -> Column:
    return latitude.between(*LATITUDE_BOUNDS) & longitude.between(*LONGITUDE_BOUNDS)


def is_located() -> Column:
    return in_region(F.col("longitude"), F.col("latitude"))


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinity. Spark orders NaN highest, so one comparison suffices."""
    return F.abs(number) < float("inf")


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two structs with projected `x` and `y` fields."""
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    return F.sqrt(dx * dx + dy * dy)


def coordinates_to_wkt(longitude: Column, latitude: Column) -> Column:
    """Format stored coordinates as a WKT point in plain decimal notation without trailing zeros."""
    x, y = (
        F.call_function("format_number", c, F.lit("0.##########"))
        for c in (longitude, latitude)
    )
    return _format_point_wkt(x, y)


def coordinates_from_wkt(wkt: Column) -> tuple[Column, Column]:
    """Parse longitude and latitude from a plain-decimal WKT point; null if invalid or too large."""
    x, y = (
        parse_coordinate(F.regexp_extract(wkt, _PLAIN_POINT_PATTERN, group))
        for group in (1, 2)
    )
    return x, y


def point_to_wkt(point: Column) -> Column:
    """Serialize a point as WKT that round-trips through `point_from_wkt` without precision loss."""
    wkt = _format_point_wkt(point["x"].cast("string"), point["y"].cast("string"))
    return F.when(is_finite(point["x"]) & is_finite(point["y"]), wkt).otherwise(
        "POINT EMPTY"
    )


def point_from_wkt(wkt: Column) -> Column:
    x, y = (
        F.regexp_extract(wkt, r"\((\S+) (\S+)\)", group).try_cast("double")
        for group in (1, 2)
    )
    return make_point(x, y)


def _format_point_wkt(x: Column, y: Column) -> Column:
    return F.concat(F.lit("POINT ("), x, F.lit(" "), y, F.lit(")"))
