"""End-to-end tests of the queries and the pipeline on the sample dataset."""

import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from curbline.llm import queries, sql
from tests.llm import test_licenses, test_simhash, test_suffix_dedup
from tests.llm.support import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(name, scale_factor="sf0.001"):
    return pq.read_table(f"{sample_dir(scale_factor)}/{name}.parquet").to_pylist()


def load_texts():
    return [(row["doc_id"], row["text"]) for row in table("documents")]


def find_contaminated_ids(scale_factor):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [normalize(item["text"]) for item in table("benchmark", scale_factor)]
    docs = {
        row["doc_id"]: normalize(row["text"])
        for row in table("documents", scale_factor)
    }
    return {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }


def run_stages(spark, docs, output_dir, scale_factor="sf0.001"):
    results = []
    for name, run_stage in corpus_pipeline.PIPELINE_STAGES:
        run_stage(spark, docs, sample_dir(scale_factor)).write.parquet(
            str(output_dir / name)
        )
        docs = spark.read.parquet(str(output_dir / name))
        results.append(docs)
    return results


@pytest.mark.parametrize("name", ["substring_dedup", "warc_round_trip"])
def test_query_matches_reference_sql(spark, name):
    connection = duckdb.connect()
    for view in ("documents", "pages"):
        connection.read_parquet(f"{sample_dir('sf0.001')}/{view}.parquet").create_view(
            view
        )
    expected = connection.sql(sql.load_statement(name)).to_arrow_table()
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir("sf0.001")).toArrow(), expected
    )


def test_suffix_dedup_matches_brute_force(spark):
    actual = (
        queries.suffix_dedup(spark, sample_dir("sf0.001")).drop("kept_sha256").collect()
    )
    assert sort_rows(actual) == sort_rows(
        r[:4] for r in test_suffix_dedup.brute_force_dedup(load_texts(), 200)
    )


def test_license_scan(spark):
    actual = queries.license_scan(spark, sample_dir("sf0.001")).collect()
    assert sort_rows(actual) == sort_rows(
        test_licenses.brute_force_license_scan(*row) for row in load_texts()
    )


def test_simhash_components(spark):
    actual = (
        queries.simhash_components(spark, sample_dir("sf0.001"))
        .drop("component_id")
        .collect()
    )
    assert dict(actual) == {
        d: f"{test_simhash.compute_simhash(text):016x}" for d, text in load_texts()
    }


def test_language_predictions_have_high_holdout_accuracy_and_low_rejection_rate(spark):
    labels = {row["doc_id"]: row["lang"] for row in table("documents", "sf0.01")}
    predictions = queries.language_predictions(spark, sample_dir("sf0.01")).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in predictions
    )
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)
    assert sum(row.rejected for row in predictions) <= 0.005 * len(labels)


def test_benchmark_leaks_match_brute_force(spark):
    leaks = (
        queries.benchmark_leaks(spark, sample_dir("sf0.01"))
        .where("contaminated")
        .collect()
    )
    assert (
        {row.doc_id for row in leaks if row.coverage == 1}
        == find_contaminated_ids("sf0.01")
        != set()
    )
    assert len(leaks) <= 1.1 * len(find_contaminated_ids("sf0.01"))


def test_balanced_shards(spark):
    actual = queries.balanced_shards(spark, sample_dir("sf0.001")).collect()
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in load_texts()}
    assert {row.doc_id: row.text_crc32 for row in actual} == checksums
    assert {(row.law, row.grown_shard) for row in actual} == {("bytes", None)}


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    docs = spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    noise = [(-1, "12345", "en", "src0", 5), (-2, "ΩΨΦ " * 99, None, None, 396)]
    results = run_stages(
        spark, docs.union(corpus(spark, noise, DOCUMENTS_SCHEMA)), tmp_path, "sf0.01"
    )
    assert all(result.columns == docs.columns for result in results[:-1])
    language_filtered, deduplicated, decontaminated, mixed, sharded = (
        result.collect() for result in results
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert min(count_ids(language_filtered)) == 0 and len(language_filtered) >= 995
    assert len({row.text for row in deduplicated}) == len(deduplicated) > 850
    assert (
        not count_ids(decontaminated).keys() & find_contaminated_ids("sf0.01")
        and len(decontaminated) > 800
    )
    assert (
        count_ids(mixed).keys() < count_ids(decontaminated).keys()
        and 1 < max(count_ids(mixed).values()) <= 3
    )
    assert count_ids(sharded) == count_ids(mixed) and {
        row.shard for row in sharded
    } == set(range(40))


def test_pipeline_handles_edge_cases_and_conflicting_columns(spark, tmp_path):
    rows = [
        (d, t, "x" if d else None, None if d == 1 else "s", None)
        for d, t in make_edge_case_rows() * 2
    ]
    docs = with_conflicting_columns(corpus(spark, rows, DOCUMENTS_SCHEMA))
    results = run_stages(spark, docs, tmp_path)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert results[-1].count() > 0


def test_pipeline_handles_empty_input(spark, tmp_path):
    for name in ("documents", "benchmark"):
        empty = pq.read_table(f"{sample_dir("sf0.001")}/{name}.parquet").slice(0, 0)
        pq.write_table(empty, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_mixing_stage_approximates_source_targets(spark):
    data_dir = sample_dir("sf0.01")
    word_counts = Counter()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for row in corpus_pipeline.mix_sources(spark, docs, data_dir).collect():
        word_counts[row.source] += len(row.text.encode().split())
    targets = dict(
        queries.source_mix(spark, data_dir).select("source", "target").collect()
    )
    assert word_counts == pytest.approx(targets, rel=0.01)
