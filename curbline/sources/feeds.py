"""Parse raw vendor records into fact table columns.

To add a vendor, write a `parse_*` function that returns named fact columns, with a required column
set to null for invalid records. `get_valid_records` and `get_invalid_records` split the result.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock, fields
from curbline.schemas import FILE_ORDER
from curbline.sources.drop_folder import PATROL_HEADERS, SCAN_HEADERS

# Start of data collection. Earlier timestamps come from a clock that was reset.
DEFAULT_HIGH_WATER_MARK = clock.parse_local_datetime("2021-01-01 00:00")


@dataclass(frozen=True)
class Vendor:
    feed: str
    number: int
    name: str

    def columns(self) -> list[Column]:
        return [F.lit(self.number).alias("no_techno"), F.lit(self.name).alias("techno")]


PATROL = Vendor("patrol", 0, "Genetec")
SCAN = Vendor("scan", 1, "Tanary-Creek")

# Maps each validation check to the fact column that is null when it fails.
VALIDATION_CHECKS = {
    "bad_time": "horodatage_lecture",
    "bad_latitude": "latitude",
    "bad_longitude": "longitude",
    "no_plate": "plaque",
}


def parse_patrol(raw_df: DataFrame) -> DataFrame:
    """Parse patrol records. The UTC timestamp is authoritative; the local timestamp is ignored."""
    typed_df = _parse_common_fields(raw_df, list(PATROL_HEADERS), time="timestamp_utc")
    wall_clock = clock.to_wall_clock("_time")
    return typed_df.select(
        *FILE_ORDER,
        fields.vehicle_id(F.col("patroller_id")).alias("sk_d_vehicule"),
        F.col("_time").alias("horodatage_lecture"),
        clock.wall_date(wall_clock).alias("date_lecture"),
        clock.wall_hour(wall_clock).alias("heure_lecture"),
        "latitude",
        "longitude",
        fields.clean_plate(F.col("license_plate")).alias("plaque"),
        fields.infraction_flag(F.col("infraction")).alias("ind_infraction"),
        fields.null_if_empty(F.col("license_plate_state")).alias("province_plaque"),
        *PATROL.columns(),
        "raw_fields",
    )


def parse_scan(raw_df: DataFrame) -> DataFrame:
    """Parse scan records, which have timezone-naive local timestamps and no vehicle ID."""
    typed_df = _parse_common_fields(raw_df, list(SCAN_HEADERS), time="time_seen")
    return typed_df.select(
        *FILE_ORDER,
        F.lit(fields.SCAN_FLEET_VEHICLE).alias("sk_d_vehicule"),
        clock.wall_clock_to_utc("_time").alias("horodatage_lecture"),
        clock.wall_date("_time").alias("date_lecture"),
        clock.wall_hour("_time").alias("heure_lecture"),
        "latitude",
        "longitude",
        fields.null_if_empty(F.col("plate")).alias("plaque"),
        fields.scan_side(F.col("scan_side")).alias("cote_lecture"),
        *SCAN.columns(),
        "raw_fields",
    )


def is_valid() -> Column:
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in VALIDATION_CHECKS.values())
    )


def is_after(high_water_mark: datetime) -> Column:
    return F.col("horodatage_lecture") > F.lit(high_water_mark)


def drop_valid_raw_fields(parsed_df: DataFrame) -> DataFrame:
    """Set `raw_fields` to null for valid records, so it is only stored for invalid ones."""
    return parsed_df.withColumn("raw_fields", F.when(~is_valid(), F.col("raw_fields")))


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that can be loaded into the fact table."""
    return parsed_df.where(is_valid()).drop("raw_fields")


def get_invalid_records(parsed_df: DataFrame, vendor: Vendor) -> DataFrame:
    """Return invalid records, with a flag per validation check and their raw fields as JSON."""
    return parsed_df.where(~is_valid()).select(
        F.lit(vendor.feed).alias("feed"),
        *FILE_ORDER,
        *(
            F.col(column).isNull().alias(check)
            for check, column in VALIDATION_CHECKS.items()
        ),
        F.to_json("raw_fields").alias("raw_fields"),
    )


def get_patrol_reads(
    raw_df: DataFrame, after: datetime = DEFAULT_HIGH_WATER_MARK
) -> DataFrame:
    """Return valid patrol records strictly after the high-water mark, as fact columns."""
    return get_valid_records(parse_patrol(raw_df)).where(is_after(after))


def get_scan_reads(raw_df: DataFrame) -> DataFrame:
    """Return valid scan records as fact columns."""
    return get_valid_records(parse_scan(raw_df))


def _parse_common_fields(
    raw_df: DataFrame, raw_columns: list[str], time: str
) -> DataFrame:
    return fields.evaluate_once(
        raw_df.withColumn("raw_fields", F.struct(*raw_columns)),
        _time=clock.parse_time(F.col(time)),
        latitude=fields.parse_coordinate(F.col("latitude")),
        longitude=fields.parse_coordinate(F.col("longitude")),
    )
