import pytest
from pyspark.sql import functions as F

from curbline.llm import fingerprints
from tests.llm.support import (
    assert_extra_columns_preserved,
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_exact_similarity(a, b):
    a, b = shingles(a), shingles(b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def estimate_similarity(spark, pairs):
    pairs_df = corpus(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    estimates_df = pairs_df.withColumns(
        {"a": fingerprints.compute_sketch(a), "b": fingerprints.compute_sketch(b)}
    ).select(
        "n",
        fingerprints.jaccard_similarity(a, b),
        fingerprints.containment(a, b),
        fingerprints.estimate_distinct_shingles(a),
    )
    return [tuple(row[1:]) for row in sorted(estimates_df.collect())]


def test_estimates_are_exact_for_texts_that_fit_in_sketch(spark):
    texts = [
        text
        for _, text in make_edge_case_rows()
        if len(shingles(text)) < fingerprints.SKETCH_SIZE
    ]
    pairs = [(a, b) for a in texts for b in texts]
    assert estimate_similarity(spark, pairs) == [
        compute_exact_similarity(a, b) for a, b in pairs
    ]


def test_estimates_for_long_texts_are_close_and_unbiased(spark):
    pairs = [
        (
            f"{generate_text(n, 300 * n)} {generate_text('a', 4000)}",
            f"{generate_text(n, 300 * n)} {generate_text(-n, 1500)}",
        )
        for n in range(1, 41)
    ]
    errors = [
        (estimate[0] - exact[0], estimate[1] - exact[1], estimate[2] / exact[2] - 1)
        for estimate, exact in zip(
            estimate_similarity(spark, pairs),
            (compute_exact_similarity(*p) for p in pairs),
            strict=True,
        )
    ]
    for metric_errors, std_error in zip(
        zip(*errors, strict=True), (0.045, 0.045, 0.09), strict=True
    ):
        assert max(map(abs, metric_errors)) < 3.5 * std_error
        assert sum(metric_errors) / len(metric_errors) == pytest.approx(
            0, abs=std_error
        )


def test_containment_in_much_larger_text_is_null(spark):
    assert estimate_similarity(
        spark, [("one short text", generate_text(1, 100_000))]
    ) == [(0, None, 1)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text("book", 30_000).split()
    chunks = [
        (1, " ".join(words[start : start + 7004])) for start in range(0, 30_000, 7000)
    ]
    rows = [*chunks, (2, " ".join(words)), (None, None)]
    sketches_df = fingerprints.fingerprint_documents(corpus(spark, rows))
    merged = dict(
        fingerprints.merge_sketches_by_group(sketches_df, ["doc_id"]).collect()
    )
    assert merged[1] == merged[2] and len(merged[1]) == 128 and merged[None] == []

    sketch_columns = (fingerprints.compute_sketch(F.lit(text)) for _, text in chunks)
    assert (
        spark.range(1)
        .select(fingerprints.merge(*sketch_columns).alias("all"))
        .first()[0]
        == merged[2]
    )


def test_sketching_uses_no_python_udf_or_shuffle(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_query_plan(fingerprints.fingerprint_documents(docs_df))
    assert "Exchange" not in plan and "Python" not in plan


def test_handles_empty_table(spark):
    assert fingerprints.fingerprint_documents(corpus(spark, [])).collect() == []


def test_preserves_extra_columns_and_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, [(1, "a b"), (1, "a b"), (None, "a\tb")])
    )
    sketches_df = fingerprints.fingerprint_documents(docs_df)
    assert_extra_columns_preserved(sketches_df)
    assert sketches_df.groupBy("sketch").count().first()["count"] == 3
