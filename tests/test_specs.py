"""Verify that every job with a SQL specification returns the same result as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lodgemart import specs
from lodgemart.catalog import discover_jobs
from tests.comparing import assert_matches_spec

# These jobs treat an empty archive as a missing export and raise an error.
JOBS_REQUIRING_EXPORT = {"stage_listing_exports", "stage_review_exports"}
CASES = [
    (dataset, name)
    for dataset in ("sample_dir", "messy_dir", "empty_dir")
    for name in filter(specs.exists, discover_jobs())
    if dataset != "empty_dir" or name not in JOBS_REQUIRING_EXPORT
]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single job on small tables leaves most cores idle."""

    def compare_with_spec(job_name: str, data_dir: str) -> None:
        assert_matches_spec(
            discover_jobs()[job_name](spark, data_dir), data_dir, job_name
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare_with_spec, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_sql_spec(comparisons, name, tables):
    comparisons[name, tables].result()
