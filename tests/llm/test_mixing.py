from collections import Counter
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from curbline.llm.mixing import (
    Mix,
    allocate_capped_shares,
    permute_index,
    cyclic_weights,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    corpus,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def rows():
    """Rows whose words are `doc_id:position`. Source `Z` sorts first and has half the rows."""
    sources = ["Z", "a", "Z", "é", "Z", None]
    rows = [
        (n, " ".join(f"{n}:{i}" for i in range(n % 41)), sources[n % 6])
        for n in range(1200)
    ]
    return [*rows, (2000, "2000:0 2000:1", "tiny"), (2001, None, "void")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = corpus(spark, rows, SOURCE_DOCS_SCHEMA)
    return Mix.of(docs, cyclic_weights(1, 2, 3), block_words=16, shard_blocks=25)


@pytest.fixture(scope="module")
def report(mix):
    return mix.report().collect()


def get_sampled_by_source(report):
    sampled = Counter()
    for row in report:
        sampled[row.source] += row.taken
    return sampled


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(100, [1, 1, 2, 0, 5], [99, 28, 30, 99, 0]) == [
        42,
        28,
        30,
        0,
        0,
    ]
    assert allocate_capped_shares(100, [1, 3], [10, 20]) == [10, 20]


def test_sampled_word_counts_match_source_targets(rows, report):
    total = sum(len((text or "").split()) for _, text, _ in rows)
    unit = (total - 6) / (1 + 2 + 2 + 3)
    targets = {
        "Z": unit,
        "a": 2 * unit,
        "tiny": 6,
        "void": 0,
        "é": 2 * unit,
        None: 3 * unit,
    }
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert get_sampled_by_source(report) == pytest.approx(targets, abs=0.5)
    for row in report:
        passes = row.target // max(row.source_size, 1)
        assert passes * row.size <= row.taken <= min(passes + 1, 3) * row.size


def test_block_contents_match_report(mix, rows, report):
    blocks = mix.blocks().collect()
    assert sorted(b.shard * 25 + b.slot for b in blocks) == list(range(len(blocks)))
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sampled = Counter()
    for block in blocks:
        words = [tuple(map(int, token.split(":"))) for token in block.tokens]
        assert {source_by_id[doc_id] for doc_id, _ in words} == {block.source}
        assert all(b == (a[0], a[1] + 1) or b[1] == 0 for a, b in zip(words, words[1:]))
        sampled.update(doc_id for doc_id, _ in words)
    assert sampled == {row.doc_id: row.taken for row in report if row.taken}
    assert max(Counter(b.source for b in blocks if len(b.tokens) != 16).values()) <= 3


def test_source_counts_per_shard_have_multinomial_mean_and_variance(mix):
    source_counts_df = mix.draws.frame.groupBy("shard").agg(
        F.expr("count_if(number = 1)")
    )
    counts = [count for _, count in source_counts_df.collect()]
    assert sum(counts) / len(counts) == pytest.approx(25 / 4, rel=0.05)
    assert pvariance(counts) == pytest.approx(25 * 1 / 4 * 3 / 4, rel=0.5)


def test_whole_document_sampling_approximates_targets(mix, rows, report):
    row_counts = Counter(map(tuple, mix.documents().collect()))
    word_counts = Counter()
    for (_, text, source), copies in row_counts.items():
        word_counts[source] += copies * len(text.split())
    assert set(row_counts) <= set(rows) and max(row_counts.values()) == 3
    assert word_counts == pytest.approx(+get_sampled_by_source(report), rel=0.01)

    copies = Counter({doc_id: count for (doc_id, _, _), count in row_counts.items()})
    untruncated = [row for row in report if row.size and row.taken % row.size == 0]
    matching = [
        row for row in untruncated if copies[row.doc_id] * row.size == row.taken
    ]
    assert len(matching) > 0.95 * len(untruncated)


@pytest.mark.parametrize("total_words", [900, 5600])
def test_short_documents_compensate_for_truncated_long_document(spark, total_words):
    rows = [(n, "word " * (10 if n else 5000), "all") for n in range(121)]
    mix = Mix.of(
        corpus(spark, rows, SOURCE_DOCS_SCHEMA), {"all": 1}, total_words, block_words=64
    )
    word_count = sum(len(row.text.split()) for row in mix.documents().collect())
    assert word_count == pytest.approx(total_words, rel=0.01)


def test_single_document_source_rounds_to_nearest_copy_count(spark):
    weights = {"none": 4, "once": 7, "still once": 13, "thrice": 26}
    docs = corpus(
        spark,
        [(n, "word " * 100, name) for n, name in enumerate(weights)],
        SOURCE_DOCS_SCHEMA,
    )
    mixed = Mix.of(docs, weights, total_words=500).documents().collect()
    assert Counter(row.source for row in mixed) == {
        "once": 1,
        "still once": 1,
        "thrice": 3,
    }


def test_report_is_independent_of_input_order_and_partitioning(
    spark, rows, report, small_tasks
):
    docs = corpus(spark, rows[::-1], SOURCE_DOCS_SCHEMA).repartition(5)
    rerun = Mix.of(docs, cyclic_weights(1, 2, 3), block_words=16, shard_blocks=25)
    assert sort_rows(rerun.report().collect()) == sort_rows(report)


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases = spark.sql("SELECT explode(array(1L, 2L, 97L, 256L)) AS size").selectExpr(
        "size", "explode(sequence(0L, 2 * size - 1)) AS n"
    )
    permuted_index = permute_index(
        F.expr("n % size"), F.col("size"), F.expr("n div size")
    )
    actual = sorted(cases.select("size", "n", permuted_index).collect())
    for size in (1, 2, 97, 256):
        indices = [index for case_size, _, index in actual if case_size == size]
        assert sorted(indices[:size]) == sorted(indices[size:]) == list(range(size))
        assert size < 3 or sorted(indices[:size]) != indices[:size] != indices[size:]


def test_edge_case_and_duplicate_rows_are_all_counted(spark):
    rows = [
        (doc_id, text, "all")
        for doc_id, text in make_edge_case_rows() + make_edge_case_rows()[:3]
    ]
    rows.append((*rows[0][:2], "unweighted"))
    mix = Mix.of(
        corpus(spark, rows, SOURCE_DOCS_SCHEMA),
        {"all": 1},
        total_words=10**9,
        most_passes=2,
    )
    sizes = [len((text or "").encode().split()) for _, text, _ in rows]
    expected = [
        (row[0], n, 2 * n * (row[2] == "all"))
        for row, n in zip(rows, sizes, strict=True)
    ]
    assert sort_rows(
        mix.report().select("doc_id", "size", "taken").collect()
    ) == sort_rows(expected)
    non_empty_rows = [row for row, size in zip(rows[:-1], sizes, strict=False) if size]
    assert sort_rows(mix.documents().collect()) == sort_rows(non_empty_rows * 2)


def test_empty_input(spark):
    mix = Mix.of(corpus(spark, [], SOURCE_DOCS_SCHEMA), cyclic_weights(1))
    assert (
        mix.report().collect()
        == mix.blocks().collect()
        == mix.documents().collect()
        == []
    )


def test_extra_columns(spark):
    docs = with_conflicting_columns(
        corpus(spark, [(1, "a", "s"), (1, "a", "s")], SOURCE_DOCS_SCHEMA)
    )
    mixed = Mix.of(docs, {"s": 1}).documents()
    assert mixed.columns == docs.columns
    assert_extra_columns_preserved(mixed)
