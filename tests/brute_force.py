"""Brute-force reference implementations used to verify the distributed algorithms."""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import groupby

Point = tuple[float, float]


def distance_to_segment(p: Point, a: Point, b: Point) -> float:
    segment = complex(*b) - complex(*a)
    offset = complex(*p) - complex(*a)
    fraction = min(max((offset / segment).real, 0), 1) if segment else 0
    return abs(offset - fraction * segment)


def douglas_peucker(points: Sequence[Point], tolerance: float) -> list[int]:
    kept_indices = {0, len(points) - 1}
    spans = [(0, len(points) - 1)]
    while spans:
        first, last = spans.pop()
        distances = {
            i: distance_to_segment(points[i], points[first], points[last])
            for i in range(first + 1, last)
        }
        max_dist = max(distances.values(), default=0)
        split_index = next(
            (i for i, dist in distances.items() if dist >= max_dist - 1e-6), None
        )
        if split_index is not None and distances[split_index] > tolerance:
            kept_indices.add(split_index)
            spans += [(first, split_index), (split_index, last)]
    return sorted(kept_indices)


def convex_hull(points: Iterable[tuple]) -> list[tuple]:
    """Return hull vertices counter-clockwise from the minimum point. Assumes exact arithmetic."""
    points = set(points)
    hull = [min(points)] if points else []
    while len(points) > 1:
        ax, ay = hull[-1]
        best = None
        for x, y in points - {hull[-1]}:
            cross_product = best and (best[0] - ax) * (y - ay) - (best[1] - ay) * (
                x - ax
            )
            is_farther = best and abs(x - ax) + abs(y - ay) > abs(best[0] - ax) + abs(
                best[1] - ay
            )
            if best is None or cross_product < 0 or (cross_product == 0 and is_farther):
                best = (x, y)
        if best == hull[0]:
            break
        hull.append(best)
    return hull


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    node_components: dict[Hashable, frozenset] = {}
    for a, b in edges:
        merged = node_components.get(a, frozenset([a])) | node_components.get(
            b, frozenset([b])
        )
        node_components.update(dict.fromkeys(merged, merged))
    return set(node_components.values())


def shortest_distances(
    sources: Iterable[Hashable], edges: Sequence[tuple]
) -> dict[Hashable, float]:
    distances = dict.fromkeys(sources, 0.0)
    changed = True
    while changed:
        changed = False
        for src, dst, length in edges:
            if src in distances and distances[src] + length < distances.get(
                dst, math.inf
            ):
                distances[dst], changed = distances[src] + length, True
    return distances


def dbscan(points: Mapping[int, Point], radius: float, min_points: int) -> list[tuple]:
    neighbours = {
        a: {b for b in points if math.dist(points[a], points[b]) <= radius}
        for a in points
    }
    core = {key for key in points if len(neighbours[key]) >= min_points}
    core_components = components((a, b) for a in core for b in neighbours[a] & core)
    labels = {key: min(component) for component in core_components for key in component}
    clusters = {
        key: min((labels[b] for b in neighbours[key] & core), default=None)
        for key in points
    }
    return sorted(
        (
            key,
            "core" if key in core else "noise" if cluster is None else "border",
            cluster,
        )
        for key, cluster in clusters.items()
    )


def min_path_cost(
    emission_costs: Sequence[Mapping[int, float]],
    transition_cost: Callable[[int, int], float],
) -> float:
    """Return the minimum total cost of a path with one state per step (Viterbi)."""
    costs = dict(emission_costs[0])
    for step in emission_costs[1:]:
        costs = {
            b: emission + min(cost + transition_cost(a, b) for a, cost in costs.items())
            for b, emission in step.items()
        }
    return min(costs.values())


def split_into_traces(reads: Iterable[Mapping]) -> list[list[Mapping]]:
    """Split each individual vehicle's reads into traces at gaps of more than two minutes.

    Each read must have its timestamp in `micros`.
    """
    eligible_reads = (read for read in reads if read["sk_d_vehicule"] not in ("0", "1"))
    sorted_reads = sorted(
        eligible_reads, key=lambda r: (r["sk_d_vehicule"], r["micros"], r["sk_f_lect"])
    )
    traces = []
    for _, vehicle_reads in groupby(sorted_reads, key=lambda r: r["sk_d_vehicule"]):
        prev_micros = -math.inf
        for read in vehicle_reads:
            if read["micros"] - prev_micros > 120e6:
                traces.append([])
            traces[-1].append(read)
            prev_micros = read["micros"]
    return traces
