import random
from collections import Counter

import numpy as np
import pytest

from curbline.llm import suffix_dedup, suffix_sort
from curbline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    assert_extra_columns_preserved,
    corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        removed = set()
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed.update(range(start, start + length))
        kept_bytes = bytes(
            byte for offset, byte in enumerate(text) if offset not in removed
        )
        num_spans = sum(offset - 1 not in removed for offset in removed)
        results.append((doc_id, len(text), len(removed), num_spans, kept_bytes))
    return sort_rows(results)


def run_dedup(spark, rows, length):
    return sort_rows(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed_spans), bytes(r.kept_bytes))
        for r in remove_repeated_bytes(corpus(spark, rows), length).collect()
    )


def test_edge_case_and_duplicate_rows_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *[(20, generate_text(20, 60))] * 2,
        (20, generate_text(21, 60)),
        (None, "x" * 200),
    ]
    assert run_dedup(spark, rows, 200) == brute_force_dedup(rows, 200)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = generate_text("edge", 200)
    rows = list(
        enumerate(
            [text, f"#{text[:199]}#{text[300:500]}#", text[600:750], text[750:900]]
        )
    )
    assert [removed for _, _, removed, *_ in run_dedup(spark, rows, 200)] == [
        200,
        200,
        0,
        0,
    ]


@pytest.mark.parametrize("length", [1, 12])
def test_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(50)))) for n in range(50)]
    assert run_dedup(spark, rows, length) == brute_force_dedup(rows, length)


def test_skewed_anchors_are_split_without_missing_duplicates(
    spark, small_tasks, monkeypatch
):
    group_sizes = []
    original_sort = suffix_dedup._sorted_repeats

    def recording_sort(chunks, length):
        group_sizes.extend(
            size for _, size in chunks.groupBy("anchor").count().collect()
        )
        return original_sort(chunks, length)

    monkeypatch.setattr(suffix_dedup, "_sorted_repeats", recording_sort)
    passage = generate_text("hot", 15)
    line = generate_text("line", 30)[:38]
    rows = [
        (
            n,
            f"{generate_text(n, 8)} {passage} {generate_text(-n, 8)} {line}{generate_text(n, 2)}",
        )
        for n in range(40)
    ]
    rows += [(100 + n, generate_text("copied", 20)) for n in range(30)]
    assert run_dedup(spark, rows, 40) == brute_force_dedup(rows, 40)
    assert max(group_sizes) <= 8


def test_empty_input(spark):
    assert run_dedup(spark, [], 200) == []


def test_extra_columns(spark):
    docs = with_conflicting_columns(corpus(spark, [(1, "abcd"), (2, "abce")]))
    assert_extra_columns_preserved(remove_repeated_bytes(docs, 3))


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    verification_results = []
    verify = suffix_sort._verified
    monkeypatch.setattr(
        suffix_sort,
        "_verified",
        lambda *args: verification_results.append(verify(*args))
        or verification_results[-1],
    )
    for seed in range(20):
        symbols = np.random.default_rng(seed).integers(1, 4, (37, 12))
        symbols[:, -1] = 0
        result = suffix_sort.sort_suffixes(symbols, np.array([1, 23, 13]), modulus=251)
        rows = symbols.tolist()
        assert symbols[result.order].tolist() == rows[:1] + sorted(rows[1:24]) + sorted(
            rows[24:]
        )
    assert False in verification_results
