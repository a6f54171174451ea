"""Parse parking time limits from saved open-data portal responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions import json_values as js
from curbline.functions.fields import evaluate_once

HTTP_OK = 200
PLACEHOLDER_RECORD_NO = 0


def parse_response_records(responses_df: DataFrame) -> DataFrame:
    """Parse each successful response into one row per record, with a 1-based `record_no`.

    A response that failed, or whose body has no array at `result.records`, yields a single row with
    `record_no` 0 and the portal's error message, if any.
    """
    body = F.col("json_text")
    is_success = F.col("status_code") == HTTP_OK
    pages_df = evaluate_once(
        responses_df,
        page=js.extract_json_array(F.when(is_success, body), "result", "records"),
        message=js.extract_json_string(body, "error", "message"),
    )
    exploded_df = pages_df.select(
        "response_id",
        "status_code",
        "message",
        F.col("page").isNull().alias("failed"),
        F.posexplode_outer("page").alias("place", "record"),
    ).where("failed OR place IS NOT NULL")
    record = F.col("record")
    return exploded_df.select(
        "response_id",
        "status_code",
        F.coalesce(F.col("place") + 1, F.lit(PLACEHOLDER_RECORD_NO)).alias("record_no"),
        js.as_integer_or_digits(js.get_variant(record, "$._id"), "bigint").alias(
            "record_id"
        ),
        js.as_integer_or_digits(js.get_variant(record, "$.ID_TRC"), "bigint").alias(
            "segment"
        ),
        js.as_integer_or_digits(js.get_variant(record, "$.DUREE_MAX"), "int").alias(
            "limit_minutes"
        ),
        js.as_string(js.get_variant(record, "$.PANNEAU")).alias("sign_text"),
        F.when(F.col("failed"), F.col("message")).alias("error_message"),
    )


def get_strictest_time_limits(records_df: DataFrame) -> DataFrame:
    """Return the shortest positive time limit for each segment, in minutes."""
    valid_df = records_df.where("limit_minutes > 0 AND segment IS NOT NULL")
    return valid_df.groupBy("segment").agg(
        F.min("limit_minutes").alias("limit_minutes")
    )
