"""Helpers for building small test inputs and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from io import StringIO
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from curbline.queries import sql
from curbline.sources.dataset import TABLES

NOON = datetime(2023, 6, 1, 16, tzinfo=UTC)

# Metres per degree at the origin used by `make_point`, which lies on the central meridian.
_EAST_M, _NORTH_M = 78150.24, 111130.43


def sample_dir(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


def make_point(east_m: float, north_m: float) -> dict[str, float]:
    """Return a point offset from a fixed origin, accurate to 1 cm within a few hundred metres."""
    return {
        "x": round(-73.5 + east_m / _EAST_M, 10),
        "y": round(45.5 + north_m / _NORTH_M, 10),
    }


def read(
    key: int, seconds: float = 0, at: tuple[float, float] | None = (0, 0), **values
) -> dict:
    """Build a stored plate read `seconds` after `NOON`, offset by `at` metres (None: no GPS fix)."""
    timestamp = values.get("horodatage_lecture", NOON + timedelta(seconds=seconds))
    local_time = timestamp.astimezone(ZoneInfo("America/Montreal"))
    point = make_point(*at) if at else {"x": 0.0, "y": 0.0}
    return {
        "sk_f_lect": key,
        "sk_d_vehicule": "car",
        "no_techno": 0,
        "horodatage_lecture": timestamp,
        "no_jour_lecture": 1,
        "date_lecture": local_time.date(),
        "heure_lecture": local_time.hour,
        "latitude": Decimal(f"{point['y']:.10f}"),
        "longitude": Decimal(f"{point['x']:.10f}"),
        "geom_point": point,
        "plaque": f"P{key}",
        "techno": "Genetec",
        "ind_infraction": 0,
        **values,
    }


def make_road(key: int, *vertex_offsets: tuple[float, float], **values) -> dict:
    vertices = [make_point(*offset) for offset in vertex_offsets]
    return {
        "id_trc": key,
        "classe": 1,
        "sens_cir": 0,
        "nb_places": 10,
        "vertices": vertices,
        **values,
    }


def record(line_no: int, utc: str | None = "2023-11-01 12:00:00", **values) -> dict:
    """Build a raw record in the first vendor's format."""
    return {
        "file_path": "a.csv",
        "line_no": line_no,
        "delivered_on": date(2023, 11, 2),
        "timestamp_utc": utc,
        "patroller_id": "car",
        "infraction": "N",
        "latitude": "45.5",
        "longitude": "-73.5",
        "license_plate": f"P{line_no}",
        **values,
    }


def make_request(
    key: int, project_id: int, *date_ranges: tuple[str | None, str | None], **values
) -> dict:
    bounds = (
        [bound and date.fromisoformat(bound) for bound in pair] for pair in date_ranges
    )
    return {
        "request_id": key,
        "id_projet": project_id,
        "no_demande": str(key),
        "dates_collecte": [
            {"date_from": start, "date_to": end} for start, end in bounds
        ],
        "project_path": f"études/{project_id}",
        **values,
    }


def frame(
    spark: SparkSession, table_or_schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame for an input table name or DDL schema. Missing mapping keys become null."""
    schema = TABLES.get(table_or_schema, table_or_schema)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples, with timestamps in UTC."""
    return _sorted_tuples((df.selectExpr(*columns) if columns else df).toArrow())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_operator_input_columns(
    plans: Iterable[str], operator: str = "Exchange"
) -> list[set[str]]:
    """Return the input columns of each `operator` node in the plans (shuffles by default)."""
    inputs = re.findall(rf"\) {operator}\nInput .*", "".join(plans))
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query on a dataset. Shared steps are computed once."""
    connection = _get_connection(data_dir)
    for step, statement in sql.resolve_steps(name).items():
        connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {statement}")
    return connection.table(name).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables are equal, ignoring row order.

    Doubles may differ by a micrometre (1e-6), or by the last stored digit of a coordinate.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    tolerances = [1.1e-10 if "itude" in name else 1e-6 for name in actual.column_names]
    for got, want in zip(_sorted_tuples(actual), _sorted_tuples(expected), strict=True):
        assert got == want or all(
            map(_is_close, got, want, tolerances)
        ), f"{got} != {want}"


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def _is_close(got, want, slack: float) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-13, abs_tol=slack)
    return got == want


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                repr(value) if isinstance(value, dict | list) else value,
            )
            for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )
