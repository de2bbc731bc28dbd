"""Test that operators that assign row numbers, ranks or IDs are deterministic under executor loss."""

import pytest

from tallyward.llm import jobs
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "job", [jobs.packed_pieces, jobs.removed_passages, jobs.source_mix]
)
def test_executor_loss_does_not_change_results(spark, request, sample_dir, job):
    expected = collect_sorted_tuples(job(spark, sample_dir))
    request.getfixturevalue("losing_executors")
    assert collect_sorted_tuples(job(spark, sample_dir)) == expected
