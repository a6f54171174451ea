"""Check that core jobs produce the same results and keys after losing shuffle files mid-run."""

import pytest

from curbline.queries import corrections, studies
from tests.outages import collect_with_shuffle_loss
from tests.support import sample_dir


@pytest.mark.parametrize(
    "job", [studies.plate_request, corrections.side_of_street_correction]
)
def test_stage_retries_produce_identical_results(spark, job):
    expected = job(spark, sample_dir("sf0.001")).collect()
    recovered = collect_with_shuffle_loss(
        spark, lambda: job(spark, sample_dir("sf0.001"))
    )
    assert expected and sorted(map(repr, recovered)) == sorted(map(repr, expected))
