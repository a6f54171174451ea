import random

import pytest

from curbline.llm.substring_dedup import remove_repeated_windows
from tests.llm.support import (
    assert_extra_columns_preserved,
    corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        num_spans = sum(position - 1 not in removed for position in removed)
        results.append((doc_id, len(words), len(removed), num_spans, kept_words))
    return sort_rows(results)


def run_dedup(spark, rows, window):
    return sort_rows(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            len(r.removed_spans),
            r.kept_text.encode().split(),
        )
        for r in remove_repeated_windows(corpus(spark, rows), window).collect()
    )


def test_edge_cases_match_brute_force(spark, any_task_size):
    rows = [(doc_id, text and text[-30_000:]) for doc_id, text in make_edge_case_rows()]
    assert run_dedup(spark, rows, 20) == brute_force_dedup(rows, 20)


def test_finds_duplicate_at_end_of_long_document(spark):
    rows = [
        (1, generate_text("end", 25)),
        (2, f"{generate_text(2, 140_000)} {generate_text('end', 25)}"),
    ]
    assert run_dedup(spark, rows, 20) == brute_force_dedup(rows, 20)


@pytest.mark.parametrize("window", [1, 6])
def test_small_vocabulary_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(60)]
    assert run_dedup(spark, rows, window) == brute_force_dedup(rows, window)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = corpus(spark, [(1, "a b c"), (2, "x\n\na  b\tc y\nz a b c\n")])
    second_doc = remove_repeated_windows(docs, 3).where("doc_id = 2").first()
    assert second_doc.kept_text == "x\n\ny\nz "
    assert [tuple(span) for span in second_doc.removed_spans] == [(1, 4), (6, 9)]


def test_duplicate_rows_and_ids(spark, any_task_size):
    rows = (
        [(1, "a b c")] * 2
        + [(2, "a b c d")] * 2
        + [(2, "e f g"), (None, "e f g"), (None, "h")]
    )
    assert [
        (doc_id, kept_words) for doc_id, *_, kept_words in run_dedup(spark, rows, 3)
    ] == [
        *[(1, [b"a", b"b", b"c"])] * 2,
        (2, [b"e", b"f", b"g"]),
        *[(2, [b"d"])] * 2,
        (None, [b"h"]),
        (None, []),
    ]


def test_empty_input(spark):
    assert run_dedup(spark, [], 20) == []


def test_extra_columns(spark, any_task_size):
    docs = with_conflicting_columns(
        corpus(spark, [(1, "a b"), (1, "a b c"), (2, "a b")])
    )
    assert_extra_columns_preserved(remove_repeated_windows(docs, 2), "n_words")
