"""Match points to nearby roads using a grid spatial index over the road network.

Each grid cell stores the candidate edges for points inside it. A point falls in exactly one cell,
so a single equi-join fetches all its candidates and the nearest is selected within the row. As
long as the index is small enough to broadcast, matching does not shuffle the reads.

Spark generates code for plain arithmetic but interprets lambdas, which is about 20x slower. The
distance calculation is therefore unrolled for the edges closest to a cell's centre. These resolve
nearly every point; the remaining edges are searched only when one could be at least as close.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline import tuning
from curbline.functions.fields import evaluate_once
from curbline.functions.projection import located_on_plane, with_plane_position
from curbline.operators.joins import lookup_join
from curbline.operators.roads import build_road_edges
from curbline.scratch import Measured, checkpoint

# A read matches a road within SEARCH_RADIUS_M and counts as parked on it within ON_ROAD_M.
SEARCH_RADIUS_M = 50
ON_ROAD_M = 10

# Tolerances for treating two distances as tied, and a point as on the centreline (neither side).
TIE_M = 1e-6
CENTRELINE_M = 1e-3

_CELL_M = 40
_CELL_KEY = ["_cell_x", "_cell_y"]
_UNROLLED_EDGES = 6
_EDGES_PER_PAGE = 1024


@dataclass(frozen=True)
class RoadIndex:
    """Grid index of road edges, built once and reused across batches.

    Dense cells are split into multiple rows (pages) to bound the row size. Only points in those
    cells are shuffled, to find the best match across pages.

    For large networks the index stays partitioned by cell, so the join shuffles only the points.
    """

    cells: Measured
    radius_m: float
    cell_m: int
    carried: tuple[str, ...]

    @classmethod
    def build(
        cls,
        roads: DataFrame,
        radius_m: float,
        nearest_only: bool = True,
        edges_per_page: int = _EDGES_PER_PAGE,
        cell_m: int = _CELL_M,
        carried: Sequence[str] = (),
    ) -> "RoadIndex":
        """Index the usable roads; `nearest_only` prunes edges that can never be the nearest.

        Larger cells reduce edge duplication but increase the candidates per point. `carried`
        lists the road columns to include in the output of `nearby`.
        """
        edges = build_road_edges(roads)
        if carried:
            edges = edges.join(roads.select("segment", *carried), "segment")
        cell_partition = f"PARTITION BY {', '.join(_CELL_KEY)}"
        window = f"OVER ({cell_partition} ORDER BY centre_m ROWS UNBOUNDED PRECEDING)"
        ranked = _explode_edge_cells(edges, radius_m, cell_m).selectExpr(
            "*",
            f"first(centre_m) {window} AS least_m",
            f"row_number() {window} - 1 AS rank",
        )
        if nearest_only:
            ranked = ranked.where(f"centre_m <= least_m + {_cell_diagonal(cell_m)}D")
        far_m = F.expr(
            f"min(centre_m) FILTER (WHERE rank >= {_UNROLLED_EDGES}) AS _far_m"
        )
        cells = _paginate_edges(
            ranked,
            _CELL_KEY,
            edges_per_page,
            far_m,
            partitioned=_exceeds_one_task(roads),
        )
        return cls(cells, radius_m, cell_m, tuple(carried))

    def nearest(
        self, points: DataFrame, key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Add the nearest road to rows with projected coordinates `x`, `y` and a unique `key`.

        Ties are broken by lowest segment id, then earliest edge. With `how="left"`, points with
        no road within the radius are kept, with nulls in the added columns:

        - `segment`, and `offset_m`, the distance to its closest point (`foot_x`, `foot_y`);
        - `distance_sur_segment` and `fraction`, the position of that point along the road;
        - `side`: 1 if right of the edge in vertex order, -1 if left, 0 if collinear.
        """
        kept_cols = [f"`{name}`" for name in points.columns]
        candidates = self._with_edges(points, key, how)
        # Lower bound on the distance to any `_far` edge, by the triangle inequality.
        far_bound = "_far_m - hypot(x - {}, y - {}) - 0.001D".format(
            *_cell_centre_sql(self.cell_m)
        )
        if self.cells.totals["last_page"]:
            paged = self._with_edges(points, key, "inner").where("_paged")
            edges = paged.selectExpr(*kept_cols, "explode(concat(_near, _far)) AS _e")
            paged_matches = _choose_among_rows(
                edges, key, f"_least <= {self.radius_m}D"
            )
            unpaged = candidates.where("_paged IS NOT TRUE")
            unpaged_matches = _select_nearest_edge(
                unpaged, kept_cols, self.radius_m, far_bound
            )
            matches = unpaged_matches.union(
                paged_matches.selectExpr(*kept_cols, "_edge")
            )
        else:
            matches = _select_nearest_edge(
                candidates, kept_cols, self.radius_m, far_bound
            )
        # The generator blocks predicate pushdown, which would re-evaluate the edge selection.
        flattened = matches.selectExpr(*kept_cols, "inline(array(_edge))")
        return _compute_match_columns(
            flattened if how == "left" else flattened.where("segment IS NOT NULL"),
            kept_cols,
        )

    def nearby(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add a `roads` array of the roads within the radius, dropping points that have none.

        `key` must be unique. Each road appears once, with its `segment`, `carried` columns and
        `offset_m`.
        """
        kept_cols = [f"`{name}`" for name in points.columns]
        fields = ["segment", *self.carried]
        fields_sql = ", ".join(f"e.`{name}` AS `{name}`" for name in fields)
        roads_in_radius = f"""filter(
            transform(concat(_near, _far), e -> struct({fields_sql}, {_distance("e.")} AS offset_m)),
            road -> road.offset_m <= {self.radius_m}D) AS roads"""
        candidates = self._with_edges(points, key, "inner")
        matches = candidates.where("NOT _paged").selectExpr(*kept_cols, roads_in_radius)
        if self.cells.totals["last_page"]:
            pages = candidates.where("_paged").selectExpr(*kept_cols, roads_in_radius)
            matches = matches.union(
                pages.groupBy(*kept_cols).agg(F.flatten(F.collect_list("roads")))
            )
        is_duplicate = " AND ".join(
            f"road.`{name}` <=> get(roads, i - 1).`{name}`" for name in fields
        )
        return (
            evaluate_once(matches, roads=F.sort_array("roads"))
            .where("array_size(roads) > 0")
            .selectExpr(
                *kept_cols,
                f"filter(roads, (road, i) -> i = 0 OR NOT ({is_duplicate})) AS roads",
            )
        )

    def _with_edges(self, points: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        cell_exprs = (f"floor({axis} / {self.cell_m}) AS _cell_{axis}" for axis in "xy")
        points_with_cell = points.selectExpr("*", *cell_exprs)
        return lookup_join(points_with_cell, self.cells, _CELL_KEY, how, spread_by=key)


def match_reads(
    reads: DataFrame, roads: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Add the nearest road to each read, or nulls if it has no valid position or road in range."""
    index = RoadIndex.build(roads, radius_m)
    return index.nearest(with_plane_position(reads), ["sk_f_lect"], "left")


def reads_on_roads(
    reads: DataFrame, roads: DataFrame | RoadIndex, radius_m: float = ON_ROAD_M
) -> DataFrame:
    """Return only the reads within `radius_m` of a road, each matched to its nearest road."""
    index = roads if isinstance(roads, RoadIndex) else RoadIndex.build(roads, radius_m)
    if index.radius_m != radius_m:
        raise ValueError(
            f"the roads are indexed for {index.radius_m} m, not for {radius_m} m"
        )
    return index.nearest(located_on_plane(reads), ["sk_f_lect"])


def locate_on_own_road(
    points: DataFrame, roads: DataFrame, key: Sequence[str]
) -> DataFrame:
    """For points that already have a `segment`, add the other columns of `RoadIndex.nearest`.

    No distance limit applies. The columns are null if the road is unknown or unusable.
    """
    rank = "row_number() OVER (PARTITION BY segment ORDER BY start_m) - 1 AS rank"
    ranked = build_road_edges(roads).selectExpr("segment", "struct(*) AS edge", rank)
    pages = _paginate_edges(ranked, ["segment"], _EDGES_PER_PAGE)
    kept_cols = [f"`{name}`" for name in points.columns if name != "segment"]
    candidates = lookup_join(points, pages, ["segment"], "left", spread_by=key)
    unpaged = candidates.where("_paged IS NOT TRUE")
    far_bound = "if(array_size(_far) > 0, 0D, NULL)"
    matches = _select_nearest_edge(unpaged, kept_cols, sys.float_info.max, far_bound)
    if pages.totals["last_page"]:
        edges = candidates.where("_paged").selectExpr(
            *kept_cols, "explode(concat(_near, _far)) AS _e"
        )
        matches = matches.union(
            _choose_among_rows(edges, key).selectExpr(*kept_cols, "_edge")
        )
    return _compute_match_columns(
        matches.selectExpr(*kept_cols, "inline(array(_edge))"), kept_cols
    )


def _exceeds_one_task(roads: DataFrame) -> bool:
    (vertex_count,) = roads.agg(F.zeroifnull(F.sum(F.array_size("vertices")))).first()
    return vertex_count > tuning.task_rows(roads.sparkSession)


def _paginate_edges(
    ranked: DataFrame,
    by: Sequence[str],
    edges_per_page: int,
    *extra_aggs: Column,
    partitioned: bool = False,
) -> Measured:
    """Paginate each group's edges by `rank`: `_near` holds the top-ranked, `_far` the rest."""
    near_filter, far_filter = (
        f"FILTER (WHERE rank {op} {_UNROLLED_EDGES})" for op in ("<", ">=")
    )
    pages = ranked.groupBy(*by, F.expr(f"rank div {edges_per_page} AS _page")).agg(
        F.expr(f"sort_array(collect_list(edge) {near_filter}) AS _near"),
        F.expr(f"collect_list(edge) {far_filter} AS _far"),
        *extra_aggs,
    )
    pages = pages.selectExpr(
        "*", f"max(_page) OVER (PARTITION BY {', '.join(by)}) > 0 AS _paged"
    )
    return checkpoint(pages, partitioned=partitioned, last_page=F.max("_page"))


def _select_nearest_edge(
    candidates: DataFrame, kept: Sequence[str], radius_m: float, far_bound: str
) -> DataFrame:
    """Select a page's nearest `_edge`; `far_bound` is a SQL lower bound on `_far` distances."""
    indices = range(_UNROLLED_EDGES)
    nearest_cases = " ".join(
        f"WHEN _d{i} <= _least + {TIE_M}D THEN _e{i}" for i in indices
    )
    full_search = f"""transform(
        array(transform(_all, e -> {_distance("e.")})),
        d -> if(array_min(d) > {radius_m}D, NULL,
            transform(array(array_min(d) + {TIE_M}D), tie -> array_min(
                filter(_all, (e, i) -> d[i] <= tie)))[0]))[0]"""
    return (
        candidates.selectExpr("*", *(f"get(_near, {i}) AS _e{i}" for i in indices))
        .selectExpr("*", *(f"{_distance(f'_e{i}.')} AS _d{i}" for i in indices))
        .selectExpr("*", f"least({', '.join(f'_d{i}' for i in indices)}) AS _least")
        .selectExpr(
            *kept,
            f"""stack(1,
                if(_least <= {radius_m}D, CASE {nearest_cases} END, NULL),
                if(least(_least, {radius_m}D) >= {far_bound}, concat(_near, _far), NULL)
            ) AS (_edge, _all)""",
        )
        .selectExpr(*kept, f"if(_all IS NULL, _edge, {full_search}) AS _edge")
    )


def _choose_among_rows(
    edges: DataFrame, key: Sequence[str], in_reach: str = "true"
) -> DataFrame:
    """Reduce the candidate edges `_e` to one row per point, with the nearest as `_edge`."""
    partition = f"PARTITION BY {', '.join(key)}"
    return (
        edges.selectExpr("*", f"{_distance('_e.')} AS _d")
        .selectExpr("*", f"min(_d) OVER ({partition}) AS _least")
        .selectExpr(
            "*", f"if({in_reach} AND _d <= _least + {TIE_M}D, _e, NULL) AS _edge"
        )
        .selectExpr(
            "*", f"row_number() OVER ({partition} ORDER BY _edge NULLS LAST) AS _rank"
        )
        .where("_rank = 1")
    )


def _distance_along_sql(prefix: str = "", x: str = "x", y: str = "y") -> str:
    """Build SQL for a point's distance along an edge's line; `prefix` qualifies the edge fields."""
    return f"(({x} - {prefix}x0) * {prefix}ux + ({y} - {prefix}y0) * {prefix}uy)"


def _right_offset_sql(prefix: str = "", x: str = "x", y: str = "y") -> str:
    return f"(({x} - {prefix}x0) * {prefix}uy - ({y} - {prefix}y0) * {prefix}ux)"


def _distance(prefix: str = "", x: str = "x", y: str = "y") -> str:
    half_length = f"{prefix}edge_m * 0.5D"
    overshoot = f"greatest(abs({_distance_along_sql(prefix, x, y)} - {half_length}) - {half_length}, 0D)"
    return f"hypot({overshoot}, {_right_offset_sql(prefix, x, y)})"


def _cell_centre_sql(cell_m: int) -> list[str]:
    return [f"(({cell_col} + 0.5D) * {cell_m})" for cell_col in _CELL_KEY]


def _cell_diagonal(cell_m: int) -> float:
    return cell_m * math.sqrt(2) + 0.001


def _explode_edge_cells(edges: DataFrame, radius_m: float, cell_m: int) -> DataFrame:
    """Explode each edge into one row per grid cell within `radius_m` of it.

    Cells are enumerated per grid column, so the cost of a long diagonal edge scales with its
    length rather than the area of its bounding box.
    """
    buffer_m = f"{radius_m + 0.001}D"

    def explode_cells(a: str, b: str) -> str:
        low = f"least({a}, {b}) - {buffer_m}"
        high = f"greatest({a}, {b}) + {buffer_m}"
        return (
            f"explode(sequence(floor(({low}) / {cell_m}), floor(({high}) / {cell_m})))"
        )

    def northing_at(easting: str, vertical_fallback: str) -> str:
        distance_along = (
            f"coalesce(try_divide({easting} - x0, ux), {vertical_fallback})"
        )
        return f"y0 + uy * least(greatest({distance_along}, 0D), edge_m)"

    return (
        edges.selectExpr(
            "*",
            "struct(*) AS edge",
            f"{explode_cells('x0', 'x0 + ux * edge_m')} AS _cell_x",
        )
        .selectExpr(
            "edge",
            "_cell_x",
            f"{northing_at(f'_cell_x * {cell_m} - {buffer_m}', '0D')} AS west",
            f"{northing_at(f'(_cell_x + 1) * {cell_m} + {buffer_m}', 'edge_m')} AS east",
        )
        .selectExpr("edge", "_cell_x", f"{explode_cells('west', 'east')} AS _cell_y")
        .selectExpr("*", f"{_distance('edge.', *_cell_centre_sql(cell_m))} AS centre_m")
        .where(f"centre_m <= {radius_m + _cell_diagonal(cell_m) / 2}D")
    )


def _compute_match_columns(matches: DataFrame, kept: Sequence[str]) -> DataFrame:
    return matches.selectExpr(
        "*",
        f"least(greatest({_distance_along_sql()}, 0D), edge_m) AS _run",
        f"{_right_offset_sql()} AS _rightwards",
    ).selectExpr(
        *kept,
        "segment",
        f"{_distance()} AS offset_m",
        "start_m + _run AS distance_sur_segment",
        "(start_m + _run) / length_m AS fraction",
        f"if(abs(_rightwards) <= {CENTRELINE_M}D, 0, int(signum(_rightwards))) AS side",
        "x0 + _run * ux AS foot_x",
        "y0 + _run * uy AS foot_y",
    )
