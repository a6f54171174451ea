"""Field-level parsing and cleaning for vendor feeds, stored reads and licensing responses."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.schemas import COORDINATE

# Sentinels that the warehouse stores for missing values.
UNREAD_PLATE = "NULL"
UNKNOWN_VEHICLE = "0"
SCAN_FLEET_VEHICLE = "1"

PLATE_LENGTH = 15
PLAIN_DECIMAL = r"-?\d+(?:\.\d+)?"


def evaluate_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a computed column's whole expression into the filter. Emitting the
    column from a generator prevents this.
    """
    passthrough_cols = (f"`{name}`" for name in frame.columns if name not in columns)
    return frame.select(
        *passthrough_cols, F.stack(F.lit(1), *columns.values()).alias(*columns)
    )


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `frame`."""
    existing_names = {column.lower() for column in frame.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def parse_coordinate(text: Column) -> Column:
    """Parse a plain decimal, rounding half-even to 10 places; null if malformed or abs >= 100."""
    # Past the eleventh decimal, rounding only depends on whether any digit is non-zero.
    truncated = F.regexp_replace(text, r"(\.\d{11})0*[1-9]\d*", r"$1\1")
    rounded = F.bround(truncated.try_cast("decimal(15,12)"), 10).try_cast(COORDINATE)
    return F.when(text.rlike(rf"^{PLAIN_DECIMAL}\z"), rounded)


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def vehicle_id(text: Column) -> Column:
    return F.coalesce(null_if_empty(text), F.lit(UNKNOWN_VEHICLE))


def clean_plate(text: Column) -> Column:
    """Return the plate in warehouse format: at most 15 characters, whitespace and case intact."""
    return F.coalesce(
        F.substring(null_if_empty(text), 1, PLATE_LENGTH), F.lit(UNREAD_PLATE)
    )


def infraction_flag(text: Column) -> Column:
    return F.when(text == "O", 1).otherwise(0)


def scan_side(text: Column) -> Column:
    return F.when(text == "R", 1).when(text == "L", -1).otherwise(0)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that non-ASCII letters are never mapped to ASCII."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def split_postal_code(text: Column) -> tuple[Column, Column]:
    """Split a Canadian postal code in half. The second half is optional; nulls if invalid."""
    code = ascii_upper(F.replace(text, F.lit(" "), F.lit("")))
    valid_code = F.when(code.rlike(r"^[A-Z]\d[A-Z](\d[A-Z]\d)?\z"), code)
    return F.substring(valid_code, 1, 3), null_if_empty(F.substring(valid_code, 4, 3))


def has_plate() -> Column:
    return F.col("plaque") != UNREAD_PLATE


def count_distinct_plates() -> Column:
    """Return an aggregate that counts distinct plates, excluding unread ones."""
    return F.count_distinct(F.when(has_plate(), F.col("plaque")))


def is_infraction() -> Column:
    return F.col("ind_infraction").eqNullSafe(1)


def is_single_vehicle() -> Column:
    """Return false for IDs shared by several vehicles, whose reads do not form a single trace."""
    return ~F.col("sk_d_vehicule").isin(UNKNOWN_VEHICLE, SCAN_FLEET_VEHICLE)
