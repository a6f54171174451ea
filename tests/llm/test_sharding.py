from collections import defaultdict

import pytest

from curbline.llm.sharding import shard_documents
from tests.llm.support import (
    assert_extra_columns_preserved,
    corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan


def shard_and_validate(spark, rows, num_shards, **options):
    """Shard the rows, assert the sharding invariants and return the rows grouped by shard."""
    result = shard_documents(corpus(spark, rows), num_shards, **options).collect()
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(rows)
    assert all(row.size == len((row.text or "").encode()) + 16 for row in result)
    shards = [
        [row for row in result if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    return shards


def max_shard_size_deviation(shards):
    sizes = [sum(row.size for row in shard) for shard in shards]
    return max(abs(size - sum(sizes) / len(sizes)) for size in sizes)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_shards_are_balanced_when_one_third_of_rows_are_duplicates(spark, shards):
    rows = [
        (n, generate_text(n if n % 3 else "hot", 5 + n % 3 * (n % 20)))
        for n in range(3000)
    ]
    rows_by_shard = shard_and_validate(spark, rows, shards, tolerance=0)
    assert max_shard_size_deviation(rows_by_shard) <= max(
        row.size for shard in rows_by_shard for row in shard
    )


def test_small_duplicate_groups_are_colocated_within_size_tolerance(spark):
    rows = [(n, generate_text(n // 3, 10)) for n in range(6000)]
    rows_by_shard = shard_and_validate(spark, rows, 7, tolerance=0.01)
    shards_by_text = defaultdict(set)
    for row in (row for shard in rows_by_shard for row in shard):
        shards_by_text[row.text].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert (
        max_shard_size_deviation(rows_by_shard)
        <= 0.01 * sum(len(text) + 16 for _, text in rows) / 7
    )


def test_edge_cases_and_more_shards_than_rows(spark):
    rows_by_shard = shard_and_validate(
        spark, [*make_edge_case_rows(), *make_edge_case_rows()[:9], (None, None)], 40
    )
    assert max_shard_size_deviation(rows_by_shard) <= max(
        row.size for shard in rows_by_shard for row in shard
    )


def test_result_is_independent_of_partitioning_and_uses_one_shuffle(spark):
    results = [
        shard_documents(
            spark.range(500, numPartitions=n).selectExpr(
                "id AS doc_id", "hex(id % 90) AS text"
            ),
            3,
        )
        for n in (1, 7)
    ]
    plan = get_query_plan(results[1])
    assert plan.count("- Exchange") == 1 and "Python" not in plan
    assert sort_rows(results[0].collect()) == sort_rows(results[1].collect())


def test_empty_input(spark):
    assert shard_and_validate(spark, [], 3) == [[], [], []]


def test_extra_columns(spark):
    docs = with_conflicting_columns(corpus(spark, [(1, "a"), (2, "b")]))
    assert_extra_columns_preserved(shard_documents(docs, 2), "size", "shard", "slot")
