import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import language_id
from curbline.llm.ngrams import ngram_counts
from curbline.llm.texts import Texts
from tests.llm.support import (
    assert_extra_columns_preserved,
    corpus,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def examples():
    """Return training rows in which `twofold` uses two scripts, with realistic label noise."""
    source_labels = [("north", "north"), ("south", "twofold"), ("east", "twofold")]
    rows = [
        (n, generate_text(n, 5 + 7 * n, source), lang)
        for n in range(40)
        for source, lang in source_labels
    ]
    rows += [(n, generate_text(-n, 3000, "south"), "north") for n in range(2)]
    return [
        *rows,
        (1, None, "north"),
        (None, "123", "digits"),
        (2, generate_text(2, 50), None),
        *rows[:9],
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return language_id.train(corpus(spark, examples, LABELLED_SCHEMA))


def predict_languages(spark, model, texts):
    predictions = language_id.identify_languages(
        corpus(spark, list(enumerate(texts))), model
    ).collect()
    return [(row.lang_pred, row.score, row.rejected) for row in sorted(predictions)]


def test_classifies_unseen_texts_across_lengths_and_scripts(spark, model):
    source_labels = {"north": "north", "south": "twofold", "east": "twofold"}
    cases = [
        (source, size)
        for source in source_labels
        for size in (3, 10, 100, 1000, 100_000)
    ]
    predictions = predict_languages(
        spark,
        model,
        [generate_text("new", size, source).title() for source, size in cases],
    )
    assert [lang for lang, _, _ in predictions] == [
        source_labels[source] for source, _ in cases
    ]
    assert all(0 < score <= 1 and not rejected for _, score, rejected in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 300, 'north')} {generate_text(1, 60_000, 'east')}"
    assert predict_languages(spark, model, [text])[0][0] == "twofold"


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 3 = 15 €", "😀 ́"]
    assert predict_languages(spark, model, texts) == [("und", 0, True)] * len(texts)


def test_out_of_distribution_texts_are_rejected_but_assigned_a_known_language(
    spark, model
):
    noise = "".join(random.Random(0).choices("bfjkpqvwx ", k=2000))
    for lang, _, rejected in predict_languages(
        spark, model, [noise, "言語 を 識別 する " * 80]
    ):
        assert rejected and lang in ("north", "twofold")


def test_model_is_independent_of_ids_and_row_order(spark, examples):
    reversed_rows = [(None, text, lang) for _, text, lang in reversed(examples)]
    original_model, reversed_model = (
        language_id.train(corpus(spark, rows, LABELLED_SCHEMA), examples=30)
        for rows in (examples, reversed_rows)
    )
    assert np.array_equal(original_model.centroids, reversed_model.centroids)
    assert all(count > 1 for count in Counter(original_model.languages).values())


def test_empty_model_does_not_reject_texts_with_letters(spark):
    model = language_id.train(corpus(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, model, ["words", "1"]) == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert predict_languages(spark, model, []) == []


def test_breaks_ties_alphabetically_by_language(spark):
    model = language_id.train(
        corpus(spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, model, ["same"]) == [("a", pytest.approx(1), False)]


def test_preserves_extra_columns(spark, model):
    docs_df = with_conflicting_columns(
        corpus(spark, [(1, "ther"), (1, "ther"), (None, None)])
    )
    assert_extra_columns_preserved(
        language_id.identify_languages(docs_df, model), "score", "rejected"
    )


def test_ngrams_are_counted_within_each_text():
    texts = ["Ab, ab!", "", "É-é  é"]
    actual = ngram_counts(Texts.of(pa.array(texts)))
    for row, normalised in enumerate([" ab ab ", "", " é é é "]):
        expected = Counter(
            normalised[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalised) - n + 1)
        )
        assert sorted(actual.dense(row)[actual.dense(row) > 0]) == sorted(
            expected.values()
        )
    assert actual.letters.tolist() == [4, 0, 3]
