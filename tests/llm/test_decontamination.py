import random
from dataclasses import replace
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm.decontamination import (
    DEFAULT_LEAK_CONFIG,
    drop_contaminated,
    find_leaks,
    lcs_length,
)
from curbline.llm.latent import LatentSpace, Tiles
from tests.llm.support import (
    assert_extra_columns_preserved,
    corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 15 + 3 * n % 70)) for n in range(150)]


def make_contaminated_text(seed, passage):
    return f"{generate_text(f'before {seed}', seed % 97)} {passage} {generate_text(f'after {seed}', seed % 53)}"


def perturb_text(text, fraction, seed):
    """Replace or drop a fraction of the words to simulate a paraphrase."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = generate_text((seed, index), rng.randrange(3), "south")
    return " ".join(words)


def leaks(
    spark,
    rows,
    items=BENCHMARK_ITEMS,
    rules=DEFAULT_LEAK_CONFIG,
    schema=BENCHMARK_SCHEMA,
):
    results = find_leaks(
        corpus(spark, rows), corpus(spark, items, schema), rules
    ).collect()
    assert all(row.contaminated == bool(row.leaks) for row in results)
    return sort_rows(
        (r.doc_id, [(leak.item_id, leak.kind) for leak in r.leaks]) for r in results
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 25_000])
def test_detects_injected_items_without_flagging_clean_documents(spark, block_bytes):
    rows = [
        (n, make_contaminated_text(n, text.upper().replace(" ", ", ")))
        for n, text in BENCHMARK_ITEMS
    ]
    rows += [
        (1000 + n, make_contaminated_text(1000 + n, perturb_text(text, 0.3, n)))
        for n, text in BENCHMARK_ITEMS
    ]
    rows += [(2000 + n, generate_text(f"clean {n}", 300)) for n in range(700)]
    leaks_by_doc = dict(
        leaks(spark, rows, rules=replace(DEFAULT_LEAK_CONFIG, block_bytes=block_bytes))
    )
    assert all(leaks_by_doc[n] == [(n, "copy")] for n, _ in BENCHMARK_ITEMS)
    assert all(
        leaks_by_doc[1000 + n] in ([(n, "paraphrase")], [(n, "excerpt")])
        for n, _ in BENCHMARK_ITEMS
    )
    assert not any(leaks_by_doc[2000 + n] for n in range(700))


def test_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = BENCHMARK_ITEMS[10][1]
    answer = "forty two marbles"
    rows = [
        (1, f"{perturb_text(question, 0.3, 1)} So: forty-two marbles."),
        (2, f"{perturb_text(question, 0.3, 1)} So: seven marbles."),
        (3, question),
        (4, " ".join([*sorted(question.split()), answer])),
    ]
    assert leaks(
        spark,
        rows,
        [(7, question, answer)],
        schema=f"{BENCHMARK_SCHEMA}, answer string",
    ) == [(1, [(7, "paraphrase")]), (2, []), (3, [(7, "copy")]), (4, [])]


def test_handles_edge_case_documents_and_items(spark, any_task_size):
    first = BENCHMARK_ITEMS[0][1]
    second = BENCHMARK_ITEMS[1][1]
    long_item = generate_text("long item", 400)
    items = [
        (0, first),
        (0, first),
        (None, second),
        (2, None),
        (3, ""),
        (4, "One"),
        (5, long_item),
    ]
    contaminated_cases = [
        (20, f"{generate_text(20, 90_000)} {first}", [(0, "copy")]),
        *[(21, f"{first} {second}", [(None, "copy"), (0, "copy")])] * 2,
        (
            21,
            make_contaminated_text(21, " ".join(long_item.split()[200:230])),
            [(5, "excerpt")],
        ),
        (None, first, [(0, "copy")]),
    ]
    rows = [*make_edge_case_rows(), *(row[:2] for row in contaminated_cases)]
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_rows()] + [
        row[::2] for row in contaminated_cases
    ]
    assert leaks(spark, rows, items) == sort_rows(expected)
    clean_df = drop_contaminated(
        corpus(spark, rows), corpus(spark, items, BENCHMARK_SCHEMA)
    )
    assert sort_rows(clean_df.collect()) == sort_rows(make_edge_case_rows())


def test_detects_repetitive_item_in_repetitive_document(spark):
    assert leaks(spark, [(1, "a b " * 200_000)], [(2, "a b " * 3000)]) == [
        (1, [(2, "copy")])
    ]


def test_handles_empty_tables(spark):
    assert leaks(spark, []) == []
    assert (
        leaks(spark, [(1, "text")], [])
        == leaks(spark, [(1, "a")], [(1, "a")])
        == [(1, [])]
    )


def test_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(corpus(spark, BENCHMARK_ITEMS[:2]))
    items_df = with_conflicting_columns(
        corpus(spark, BENCHMARK_ITEMS[:1], BENCHMARK_SCHEMA)
    )
    assert_extra_columns_preserved(find_leaks(docs_df, items_df), "contaminated")


def test_randomised_svd_finds_leading_singular_values_and_vectors(spark):
    rng = np.random.default_rng(0)
    passages = 1 + 20 * rng.integers(0, 3, (401, 1)) + rng.integers(0, 20, (401, 32))
    packed_tiles = (
        Tiles.of(passages[1:].ravel(), np.full(100, 128)).packed().to_pylist()
    )
    tiles_df = corpus(spark, [(tiles,) for tiles in packed_tiles], "tiles binary")
    space = LatentSpace.fit(
        tiles_df, Tiles.of(passages[0], np.array([32])), 61, rank=4, passes=3
    )

    idf = space.idf[1:-1]
    matrix = (
        np.array([np.bincount(passage, minlength=61)[1:] for passage in passages]) * idf
    )
    assert idf == pytest.approx(
        np.log(402 / (np.count_nonzero(matrix[1:], axis=0) + 1))
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[1:] /= np.sqrt(400)
    _, singular_values, singular_vectors = np.linalg.svd(matrix)
    actual = space.term_vectors[1:-1] / idf[:, None] * singular_values[:4]
    assert np.abs(singular_vectors[:4] @ actual).diagonal() == pytest.approx(
        np.ones(4), abs=1e-3
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_lcs_length_matches_recursive_definition(a, b):
    @cache
    def reference_lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        if a[i] == b[j]:
            return 1 + reference_lcs_length(i + 1, j + 1)
        return max(reference_lcs_length(i + 1, j), reference_lcs_length(i, j + 1))

    assert lcs_length(a, b) == reference_lcs_length(0, 0)
