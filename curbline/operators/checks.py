"""Data integrity checks that jobs run before committing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def find_duplicate_key(df: DataFrame, key_columns: Sequence[str]) -> str | None:
    """Return one duplicate key as JSON, or None if all keys are unique."""
    duplicates_df = (
        df.groupBy(*key_columns).agg(F.count("*").alias("_rows")).where("_rows > 1")
    )
    return duplicates_df.agg(F.min(F.to_json(F.struct(*key_columns)))).first()[0]


def require_unique(df: DataFrame, key_columns: Sequence[str]) -> None:
    """Raise `IntegrityError` with an example key if any key is duplicated."""
    if duplicate_key := find_duplicate_key(df, key_columns):
        raise IntegrityError(f"key {duplicate_key} occurs more than once")
