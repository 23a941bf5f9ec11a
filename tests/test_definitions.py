"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    FAST_BOOSTING_PARAMS,
    assert_same_rows,
    run_sql_definition,
)
from wardcast.catalog import discover_jobs
from wardcast.definitions import has_sql_definition
from wardcast.session import settings

JOBS = discover_jobs()
# This job returns row counts, which do not depend on the number of trees.
JOBS["run_all_stages"] = partial(JOBS["run_all_stages"], boosting=FAST_BOOSTING_PARAMS)

# Maps each dataset's fixture name to the Spark configuration its jobs run with.
CONF_BY_DATASET = {
    "sample_dir": {},
    "odd_dir": LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "America/St_Johns"},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because small jobs leave most cores idle."""
    data_dirs = {}
    for dataset in CONF_BY_DATASET:
        with suppress(pytest.skip.Exception):
            data_dirs[dataset] = request.getfixturevalue(dataset)

    def compare(dataset: str, job_name: str) -> None:
        session = spark.newSession()
        data_dir = data_dirs[dataset]
        with settings(session, CONF_BY_DATASET[dataset]):
            assert_same_rows(
                JOBS[job_name](session, data_dir),
                run_sql_definition(job_name, data_dir),
            )

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    cases = [
        (case["tables"], case["name"])
        for case in selected_params
        if case["tables"] in data_dirs
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_definition(name)])
@pytest.mark.parametrize("tables", CONF_BY_DATASET)
def test_job_matches_sql_definition(request, comparisons, tables, name):
    request.getfixturevalue(tables)
    comparisons[tables, name].result()
