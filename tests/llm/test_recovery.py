"""Test that results are unchanged when a worker's shuffle files are lost mid-job."""

import pytest

import corpus_pipeline
from curbline.llm import queries
from tests.llm.support import sort_rows
from tests.outages import collect_with_shuffle_loss
from tests.support import sample_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.suffix_dedup,
        queries.warc_round_trip,
        queries.license_scan,
        corpus_pipeline.run,
    ],
)
def test_stage_retries_do_not_change_result(spark, query):
    expected = query(spark, sample_dir("sf0.001")).collect()
    actual = collect_with_shuffle_loss(
        spark, lambda: query(spark, sample_dir("sf0.001"))
    )
    assert expected and sort_rows(actual) == sort_rows(expected)
