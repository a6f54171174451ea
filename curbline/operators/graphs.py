"""Block-partitioned graph algorithms.

Road networks and chains of similar plates have a large diameter, so propagating messages one hop
per Spark job would take thousands of jobs. Instead, edges are range-partitioned by node id into
blocks of bounded size. Each task solves its block locally, and only cross-block edges need another
iteration. Node ids that sort by location keep the number of cross-block edges low.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from curbline import tuning
from curbline.operators.joins import lookup_join
from curbline.scratch import Measured, checkpoint, spill

# Approximate cost of one trip's route search, in equivalent rows of ordinary processing.
_ROWS_PER_TRIP = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` of the undirected links (`a`, `b`) with its `component`, a member's id.

    Each iteration contracts every block's components to single nodes, chosen at random so that the
    graph shrinks geometrically regardless of its shape (Łącki, Mirrokni and Włodarczyk, "Connected
    components at scale via local contractions", 2018).
    """
    node_type = dict(links.dtypes)["a"]
    schema = f"node {node_type}, component {node_type}"
    label_history: list[DataFrame] = []
    remaining = _symmetrize_edges(links)
    while True:
        seed = F.lit(len(label_history))
        ranked = _partition_edges(remaining, "a", "b").select(
            "a",
            "b",
            F.xxhash64("a", seed).alias("rank_a"),
            F.xxhash64("b", seed).alias("rank_b"),
        )
        labels = ranked.mapInArrow(_label_block, schema)
        if _get_block_count(remaining) == 1:
            label_history.append(checkpoint(labels).frame)
            break
        # A node gets one label per block it appears in; these must merge into one component.
        node_labels = checkpoint(
            labels.groupBy("node").agg(
                F.min_by("component", F.xxhash64("component", seed)).alias("component"),
                F.collect_set("component").alias("labels"),
            )
        ).frame
        label_history.append(node_labels.drop("labels"))
        remaining = _symmetrize_edges(
            node_labels.selectExpr("component AS a", "explode(labels) AS b").where(
                "a != b"
            )
        )

    resolved = label_history.pop()
    for labels in reversed(label_history):
        merged = lookup_join(
            labels, resolved.toDF("component", "merged"), ["component"], "left"
        )
        resolved = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return resolved


def compute_shortest_distances(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return the shortest `distance` from any source `node` to each reachable node.

    `links` are directed, with `origin`, `destination` and a non-negative `length`.
    """
    measured = checkpoint(links.select("origin", "destination", "length"))
    partitioned = _partition_edges(measured, "origin", "destination")
    blocks = checkpoint(partitioned.withColumn("block", F.spark_partition_id())).frame
    node_blocks = blocks.select(F.col("origin").alias("node"), "block").distinct()

    distances = sources.distinct().selectExpr(
        "node", "0D AS distance", "-1 AS found_in"
    )
    # Skip the block that found a distance, since it has already propagated it locally.
    while (
        seeds := checkpoint(
            distances.join(node_blocks, "node").where("block != found_in")
        )
    ).rows:
        distances = spill(_relax_distances(distances, blocks, seeds)).frame
    return distances.drop("found_in")


def find_shortest_routes(
    trips: DataFrame, links: DataFrame, longest_m: float
) -> DataFrame:
    """Find each trip's shortest route from `origin` to `destination` within its `limit_m`.

    Trips and `roads.build_directed_links` both have `start`, their origin's planar coordinates. No
    limit may exceed `longest_m`, so a map tile's trips need only the links in that tile and its
    neighbours. Returns `origin`, `destination`, `route_m` and `route`, which lists the `segment`,
    `direction` and `length_m` of each link traversed. Skewed tiles are salted by origin across
    several tasks, with the links replicated to each.
    """
    spark = trips.sparkSession
    tile_cols = {
        f"tile_{axis}": F.floor(F.col(f"start.{axis}") / longest_m) for axis in "xy"
    }
    trips_with_tile = checkpoint(trips.withColumns(tile_cols)).frame
    trips_per_task = tuning.task_rows(spark) / _ROWS_PER_TRIP
    num_splits = F.least(
        F.ceil(F.count("*") / trips_per_task), F.lit(tuning.get_max_splits(spark))
    )
    tiles = checkpoint(
        trips_with_tile.groupBy(*tile_cols).agg(num_splits.alias("ways"))
    )

    nearby_links = links
    for name, index in tile_cols.items():
        nearby_links = nearby_links.withColumn(
            name, F.explode(F.sequence(index - 1, index + 1))
        )
    tiled_links = lookup_join(nearby_links, tiles, list(tile_cols)).select(
        *tile_cols,
        F.explode(F.sequence(F.lit(0), F.col("ways") - 1)).alias("way"),
        "origin",
        "destination",
        F.col("length_m").alias("length"),
        F.struct("segment", "direction", "length_m").alias("link"),
    )
    tiled_trips = lookup_join(trips_with_tile, tiles, list(tile_cols)).selectExpr(
        "tile_x AS x",
        "tile_y AS y",
        "pmod(xxhash64(origin), ways) AS share",
        "origin",
        "destination",
        "limit_m",
    )

    def group_by_salted_tile(df: DataFrame) -> GroupedData:
        # Routing costs far more than the data size suggests, so partitions must not be coalesced.
        keys = df.columns[:3]
        return df.repartition(tuning.get_shuffle_partitions(spark), *keys).groupBy(
            *keys
        )

    schema = """origin string, destination string, route_m double,
        route array<struct<segment: bigint, direction: int, length_m: double>>"""
    return (
        group_by_salted_tile(tiled_trips)
        .cogroup(group_by_salted_tile(tiled_links))
        .applyInArrow(_route_tile, schema)
    )


def _relax_distances(
    distances: DataFrame, blocks: DataFrame, seeds: Measured
) -> DataFrame:
    """Update `distances` by running a shortest-path search from the seeds in each block.

    `found_in` is the block that improved a distance, or null if the distance is unchanged.
    """
    active_blocks = seeds.narrow(seeds.frame.select("block").distinct())
    links = lookup_join(blocks, active_blocks, ["block"], "left_semi").groupBy("block")
    sources = seeds.frame.selectExpr("block AS seeded_block", "node", "distance")
    schema = distances.schema.toNullable()
    candidates = links.cogroup(sources.groupBy("seeded_block")).applyInArrow(
        _compute_block_distances, schema
    )
    previous = distances.withColumn("found_in", F.lit(None).cast("int"))
    # Nulls sort first, so a distance only counts as improved if it is strictly shorter.
    shortest = F.min(F.struct("distance", "found_in")).alias("least")
    return (
        candidates.unionByName(previous)
        .groupBy("node")
        .agg(shortest)
        .select("node", "least.*")
    )


def _symmetrize_edges(links: DataFrame) -> Measured:
    return checkpoint(links.selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct())


def _get_block_count(edges: Measured) -> int:
    return max(1, math.ceil(edges.rows / tuning.task_rows(edges.frame.sparkSession)))


def _partition_edges(edges: Measured, *range_cols: str) -> DataFrame:
    """Range-partition by both endpoints, so a high-degree node's edges can span several blocks."""
    return edges.frame.repartitionByRange(_get_block_count(edges), *range_cols)


def _label_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node of its component within the block."""
    block = list(batches)
    if not block:
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in "ab" for batch in block]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[codes] = np.concatenate(
        [batch[f"rank_{side}"] for side in "ab" for batch in block]
    )
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[codes], 2)
    root = np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})


def _build_adjacency_list(
    links: pa.Table,
) -> dict[Hashable, list[tuple[float, Hashable, int]]]:
    """Map each node to the (length, destination, row index) of its outgoing links."""
    adjacency = defaultdict(list)
    columns = (links[name].to_pylist() for name in ("origin", "destination", "length"))
    for link_idx, (origin, destination, length) in enumerate(
        zip(*columns, strict=True)
    ):
        adjacency[origin].append((length, destination, link_idx))
    return adjacency


def _run_dijkstra(
    adjacency: dict[Hashable, list[tuple[float, Hashable, int]]],
    sources: Iterable[tuple[float, Hashable]],
) -> Iterator[tuple[float, Hashable, int]]:
    """Run Dijkstra's algorithm, yielding (distance, node, incoming link's row index or -1)."""
    queue = sorted((distance, node, -1) for distance, node in sources)
    visited = set()
    while queue:
        distance, node, incoming_idx = heapq.heappop(queue)
        if node not in visited:
            visited.add(node)
            yield distance, node, incoming_idx
            for length, destination, link_idx in adjacency.get(node, ()):
                if destination not in visited:
                    heapq.heappush(queue, (distance + length, destination, link_idx))


def _compute_block_distances(links: pa.Table, seeds: pa.Table) -> pa.Table:
    sources = zip(seeds["distance"].to_pylist(), seeds["node"].to_pylist(), strict=True)
    distances, nodes, _ = zip(
        *_run_dijkstra(_build_adjacency_list(links), sources), strict=True
    )
    block = pa.repeat(seeds["seeded_block"][0], len(nodes))
    return pa.table(
        {
            "node": pa.array(nodes, seeds["node"].type),
            "distance": distances,
            "found_in": block,
        }
    )


def _route_tile(trips: pa.Table, links: pa.Table) -> pa.Table:
    # Sort by segment so that ties between equal-length links are broken deterministically.
    links = links.take(
        links["link"]
        .combine_chunks()
        .field("segment")
        .to_numpy()
        .argsort(kind="stable")
    )
    adjacency = _build_adjacency_list(links)
    origins = links["origin"].to_pylist()
    link_details = links["link"].to_pylist()
    limits_by_origin = defaultdict(dict)
    for trip in trips.to_pylist():
        limits_by_origin[trip["origin"]][trip["destination"]] = trip["limit_m"]
    routes = []
    for origin, pending_limits in limits_by_origin.items():
        max_distance = max(pending_limits.values())
        incoming_links = {}
        for distance, node, link_idx in _run_dijkstra(adjacency, [(0.0, origin)]):
            if distance > max_distance or not pending_limits:
                break
            incoming_links[node] = link_idx
            if distance <= pending_limits.pop(node, -1):
                route = []
                while link_idx >= 0:
                    route.append(link_details[link_idx])
                    link_idx = incoming_links[origins[link_idx]]
                routes.append(
                    {
                        "origin": origin,
                        "destination": node,
                        "route_m": distance,
                        "route": route[::-1],
                    }
                )
    field_types = {
        "origin": pa.string(),
        "destination": pa.string(),
        "route_m": pa.float64(),
    }
    link_type = pa.struct(
        {"segment": pa.int64(), "direction": pa.int32(), "length_m": pa.float64()}
    )
    return pa.Table.from_pylist(
        routes, pa.schema({**field_types, "route": pa.list_(link_type)})
    )
