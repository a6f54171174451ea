"""Transverse Mercator projection using built-in Spark SQL functions.

It uses Krüger's series to fourth order, as given in C. F. F. Karney, "Transverse Mercator with an
accuracy of a few nanometers" (2011). Within a zone the error is far below a micrometre.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.points import is_located

# Coefficients of n, n², n³ and so on for each harmonic, where n is the third flattening.
_CONFORMAL_TO_PLANE = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_PLANE_TO_CONFORMAL = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)


@dataclass(frozen=True)
class TransverseMercator:
    """A projection zone with its origin on the equator. Defaults to the GRS80 ellipsoid."""

    central_meridian: float
    scale: float
    false_easting: float
    false_northing: float = 0.0
    semi_major_axis: float = 6378137.0
    inverse_flattening: float = 298.257222101

    def to_plane(self, df: DataFrame, longitude: str, latitude: str) -> DataFrame:
        """Add easting `x` and northing `y` in metres, given SQL expressions in degrees."""
        e = 2 * math.sqrt(self._n) / (1 + self._n)
        e_sine = f"{_double_literal(e)} * _sine"
        ellipsoid_correction = (
            f"pow((1 - {e_sine}) / (1 + {e_sine}), {_double_literal(e / 2)})"
        )
        spherical_df = _apply_steps(
            df,
            [
                f"radians(double({longitude}) - {_double_literal(self.central_meridian)}) AS _lambda",
                f"sin(radians(double({latitude}))) AS _sine",
            ],
            [f"sqrt((1 + _sine) / (1 - _sine)) * {ellipsoid_correction} AS _stretch"],
            [
                "atan2(_stretch - 1 / _stretch, 2 * cos(_lambda)) AS _xi",
                "2 * sin(_lambda) / (_stretch + 1 / _stretch) AS _tanh_eta",
            ],
            ["(1 + _tanh_eta) / (1 - _tanh_eta) AS _growth"],
        )
        north_series, east_series = self._series(_CONFORMAL_TO_PLANE, "_xi")
        return _select_results(
            spherical_df,
            df.columns,
            x=f"{_double_literal(self.false_easting)} + {self._radius} * (ln(_growth) / 2 + {east_series})",
            y=f"{_double_literal(self.false_northing)} + {self._radius} * (_xi + {north_series})",
        )

    def to_degrees(self, df: DataFrame, x: str, y: str) -> DataFrame:
        """Add or replace `longitude` and `latitude`, given SQL expressions in projected metres."""
        north_series, east_series = self._series(_PLANE_TO_CONFORMAL, "_north")
        spherical_df = _apply_steps(
            df,
            [
                f"({x} - {_double_literal(self.false_easting)}) / {self._radius} AS _east",
                f"({y} - {_double_literal(self.false_northing)}) / {self._radius} AS _north",
            ],
            ["exp(2 * _east) AS _growth"],
            [f"_north - {north_series} AS _xi", f"_east - {east_series} AS _eta"],
            ["asin(sin(_xi) / cosh(_eta)) AS _chi"],
        )
        latitude_corrections = (
            f"{w} * sin({2 * k} * _chi)"
            for k, w in self._weights(_CONFORMAL_TO_GEODETIC)
        )
        return _select_results(
            spherical_df,
            df.columns,
            longitude=f"{_double_literal(self.central_meridian)} + degrees(atan2(sinh(_eta), cos(_xi)))",
            latitude=f"degrees(_chi + {' + '.join(latitude_corrections)})",
        )

    @property
    def _n(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def _radius(self) -> str:
        n = self._n
        return _double_literal(
            self.scale * self.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
        )

    def _weights(
        self, harmonics: Sequence[Sequence[float]]
    ) -> Iterator[tuple[int, str]]:
        for k, coefficients in enumerate(harmonics, start=1):
            yield k, _double_literal(
                sum(c * self._n**power for power, c in enumerate(coefficients, 1))
            )

    def _series(self, harmonics: Sequence[Sequence[float]], xi: str) -> tuple[str, str]:
        """Build SQL for the sums over sin(2kξ) cosh(2kη) and over cos(2kξ) sinh(2kη).

        The hyperbolic functions are slow in the JVM, so they are derived from `_growth`, exp(2η).
        """
        north_terms, east_terms = [], []
        for k, weight in self._weights(harmonics):
            power = f"({' * '.join(['_growth'] * k)})"
            north_terms.append(
                f"{weight} * sin({2 * k} * {xi}) * ({power} + 1 / {power})"
            )
            east_terms.append(
                f"{weight} * cos({2 * k} * {xi}) * ({power} - 1 / {power})"
            )
        return (
            f"(({' + '.join(north_terms)}) * 0.5D)",
            f"(({' + '.join(east_terms)}) * 0.5D)",
        )


# EPSG:32188, NAD83 / MTM zone 8. NAD83 and WGS84 are treated as the same datum.
PLANE = TransverseMercator(central_meridian=-73.5, scale=0.9999, false_easting=304800.0)


def with_plane_position(reads: DataFrame) -> DataFrame:
    """Add projected `x` and `y` in metres, null for reads without a valid location."""
    masked_df = reads.withColumn("_latitude", F.when(is_located(), F.col("latitude")))
    return PLANE.to_plane(masked_df, "longitude", "_latitude").drop("_latitude")


def located_on_plane(reads: DataFrame) -> DataFrame:
    """Filter to reads with a valid location and add projected `x` and `y` in metres."""
    return PLANE.to_plane(reads.where(is_located()), "longitude", "latitude")


def _apply_steps(df: DataFrame, *steps: Sequence[str]) -> DataFrame:
    for step in steps:
        df = df.selectExpr("*", *step)
    return df


def _select_results(
    df: DataFrame, passthrough_cols: Sequence[str], **results: str
) -> DataFrame:
    """Select results through a generator so that downstream filters cannot recompute the series."""
    generator = f"stack(1, {', '.join(results.values())}) AS ({', '.join(results)})"
    return df.selectExpr(
        *(f"`{name}`" for name in passthrough_cols if name not in results), generator
    )


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"
