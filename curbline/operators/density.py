"""Exact density-based clustering (DBSCAN) on a grid.

Following Gan and Tao, "DBSCAN revisited" (2015), cells are small enough that all points in a cell
are neighbours. Every point in a dense cell is therefore a core point, and clusters are merged at
the cell level. Neighbours are only enumerated for points in sparse cells, so the cost stays linear
regardless of local density.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.graphs import connected_components
from curbline.operators.joins import lookup_join
from curbline.operators.proximity import find_nearby_groups, join_within_radius
from curbline.scratch import checkpoint

_CELLS_PER_COLUMN = 2**32
_POSITION_COLUMNS = ("cell", "x", "y", "least_key")


def cluster_by_density(
    points: DataFrame, key: str, radius_m: float, min_points: int
) -> DataFrame:
    """Label each point (`key`, `x`, `y`) with its DBSCAN `kind` and `cluster`.

    A point is `core` if at least `min_points` points, including itself, are within the radius. Core
    points within the radius of each other form a cluster, identified by its smallest core key. A
    non-core point is `border` if a core point is within the radius, and takes the lowest such
    cluster id; otherwise it is `noise`.
    """
    cell_size = radius_m / math.sqrt(2) * 0.999
    cell_id = F.floor(F.col("x") / cell_size) * _CELLS_PER_COLUMN + F.floor(
        F.col("y") / cell_size
    )
    gridded_df = checkpoint(points.select(key, "x", "y", cell_id.alias("cell"))).frame
    positions_df = _aggregate_positions(gridded_df, key, min_points)
    neighbours_df = join_within_radius(
        positions_df,
        positions_df.where("NOT in_full_cell").select(*_POSITION_COLUMNS),
        radius_m,
    )
    core_df = _find_core_positions(positions_df, neighbours_df, min_points)

    clustered_df = lookup_join(
        core_df, _cluster_core_cells(core_df, radius_m), ["cell"]
    )
    core_labels = checkpoint(clustered_df.select("x", "y", "cluster"))
    border_labels_df = (
        lookup_join(neighbours_df, core_labels, ["x", "y"])
        .groupBy("centre.x", "centre.y")
        .agg(F.min("cluster").alias("nearby_cluster"))
    )
    labels_df = core_labels.frame.join(border_labels_df, ["x", "y"], "full")
    kind = (
        F.when(F.col("cluster").isNotNull(), "core")
        .when(F.col("nearby_cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    return lookup_join(
        gridded_df, labels_df, ["x", "y"], "left", spread_by=[key]
    ).select(
        key,
        kind.alias("kind"),
        F.coalesce("cluster", "nearby_cluster").alias("cluster"),
    )


def _aggregate_positions(gridded_df: DataFrame, key: str, min_points: int) -> DataFrame:
    """Return distinct positions with a point count (`weight`) and dense-cell flag (`in_full_cell`)."""
    point_count = F.count("*")
    positions_df = gridded_df.groupBy("cell", "x", "y").agg(
        point_count.alias("weight"), F.min(key).alias("least_key")
    )
    cells_df = gridded_df.groupBy("cell").agg(
        (point_count >= min_points).alias("in_full_cell")
    )
    return checkpoint(lookup_join(positions_df, cells_df, ["cell"])).frame


def _find_core_positions(
    positions_df: DataFrame, neighbours_df: DataFrame, min_points: int
) -> DataFrame:
    sparse_cell_core_df = (
        neighbours_df.groupBy("centre")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("weight") >= min_points)
        .select("centre.*")
    )
    return checkpoint(
        positions_df.where("in_full_cell")
        .select(*_POSITION_COLUMNS)
        .union(sparse_cell_core_df)
    ).frame


def _cluster_core_cells(core_df: DataFrame, radius_m: float) -> DataFrame:
    """Assign a `cluster` to every `cell` that contains core points."""
    cells_df = core_df.groupBy("cell").agg(F.min("least_key").alias("least_key"))
    neighbour_offsets = [
        dx * _CELLS_PER_COLUMN + dy
        for dx in range(3)
        for dy in range(-2, 3)
        if (dx, dy) > (0, 0)
    ]
    candidate_pairs_df = cells_df.selectExpr(
        "cell AS a",
        f"explode(array({', '.join(f'cell + {offset}' for offset in neighbour_offsets)})) AS b",
    )
    edges_df = find_nearby_groups(
        core_df.selectExpr("cell AS `group`", "x", "y"), candidate_pairs_df, radius_m
    )
    components_df = connected_components(
        edges_df.union(cells_df.select("cell", "cell"))
    )
    members_df = cells_df.join(components_df.withColumnRenamed("node", "cell"), "cell")
    cluster_ids_df = members_df.groupBy("component").agg(
        F.min("least_key").alias("cluster")
    )
    return lookup_join(components_df, cluster_ids_df, ["component"]).selectExpr(
        "node AS cell", "cluster"
    )
