"""Cross-check each query against an independent SQL implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tableferry.catalog import JOBS
from tableferry.plans.crosscheck import get_crosscheck_sql
from tests.support import assert_matches_sql

CROSSCHECKED_JOBS = [name for name in JOBS if get_crosscheck_sql(name)]
EMPTY_INPUT_ROW_COUNTS = {"approx_distinct_profile": 13, "approx_amount_quantiles": 14}


@pytest.fixture(scope="module")
def results(spark, request):
    """Return a future for each selected test case. A single job on tiny tables leaves most
    cores idle, so jobs run concurrently, each in its own Spark session."""

    def run_job(name, data_dir):
        return JOBS[name](spark.newSession(), data_dir).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", CROSSCHECKED_JOBS)
def test_result_matches_reference_sql(results, request, name, tables):
    assert_matches_sql(
        results[name, tables].result(), name, request.getfixturevalue(tables)
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in CROSSCHECKED_JOBS]
)
def test_job_without_reference_sql_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
