import random

import numpy as np
import pytest
import xxhash

from curbline.llm import bk_tree
from curbline.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_edges,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_clustered_hashes(
    rng, num_clusters, samples_per_cluster, num_variable_bits
):
    values = set()
    for _ in range(num_clusters):
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), num_variable_bits
        )
        for _ in range(samples_per_cluster):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(6)))
            )
    return [value - 2**63 for value in values]


def test_edge_cases_and_near_duplicates_match_brute_force(spark, any_task_size):
    words = generate_text("near", 500).split()
    edits = [
        (100 + n, " ".join(words[:n] + ["edit"] + words[n + 2 :]))
        for n in range(0, 400, 8)
    ]
    rows = [
        *make_edge_case_rows(),
        *edits,
        (15, "one"),
        (16, "É two"),
        (17, "é two"),
        (17, "one"),
        (1, None),
    ]
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = connected_components(values, find_hamming_pairs(values, 2))
    expected = [
        (
            d,
            value,
            min(
                (i for i, v in fingerprints if v in components[value] and i),
                default=None,
            ),
        )
        for d, value in fingerprints
    ]
    assert max(map(len, components.values())) > 5
    actual = group_near_duplicates(corpus(spark, rows)).collect()
    assert sort_rows(
        (d, value % 2**64, component_id) for d, value, component_id in actual
    ) == sort_rows(expected)


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_spanning_edges_preserve_components_with_skewed_keys(
    spark, small_tasks, radius
):
    rng = random.Random(radius)
    values = generate_clustered_hashes(rng, 1, 100, 24) + generate_clustered_hashes(
        rng, 50, 4, 6
    )
    edges = find_spanning_edges(
        corpus(spark, [(v,) for v in values], "fingerprint long"), radius
    )
    assert connected_components(values, edges.collect()) == connected_components(
        values, find_hamming_pairs(values, radius)
    )


def test_bk_tree_finds_values_within_radius_without_full_scan(monkeypatch):
    values = np.array(generate_clustered_hashes(random.Random(0), 100, 10, 8))
    keys = values % 2
    visits = []
    distance = bk_tree._distance
    forest = bk_tree.Forest.of(keys, values)
    monkeypatch.setattr(
        bk_tree, "_distance", lambda a, b: visits.append(len(a)) or distance(a, b)
    )
    actual = [
        pair
        for probes, nodes in forest.within(2, keys, values)
        for pair in zip(
            values[probes].tolist(), forest.values[nodes].tolist(), strict=True
        )
    ]
    expected = [
        (a, b) for a, b in find_hamming_pairs(values.tolist(), 2) if a % 2 == b % 2
    ]
    assert sorted(actual) == sorted(expected)
    assert sum(visits) < len(values) ** 2 / 10


def test_keeps_exactly_one_row_per_duplicate_group(spark, any_task_size):
    a, b, c = (generate_text(seed, 80) for seed in "abc")
    rows = [
        (2, a),
        (1, a.upper()),
        (1, a.upper()),
        (3, b),
        (None, b),
        (None, c),
        (None, c),
    ]
    deduplicated = drop_near_duplicates(
        corpus(spark, [*rows, (5, None), (4, "")])
    ).collect()
    assert sort_rows(deduplicated) == sort_rows(
        [(1, a.upper()), (3, b), (None, c), (4, "")]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


def test_extra_columns(spark):
    docs = with_conflicting_columns(corpus(spark, [(1, "a"), (1, "a"), (2, "a")]))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_extra_columns_preserved(deduplicated)
