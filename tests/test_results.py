"""Compare every job that has an exact result with its plain SQL or row-by-row reference."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from innledger.jobs import discover_jobs
from innledger.plain_sql import get_plain_sql
from tests import one_by_one
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_rows,
    get_physical_plan,
    read_hotel,
    collect_tuples,
    run_sql,
)

JOBS = {
    name: (
        partial(job, now="2026-01-05 13:00:00")
        if "$now" in (get_plain_sql(job) or "")
        else job
    )
    for name, job in discover_jobs().items()
}
ORDER_DEPENDENT_JOBS = [name for name in JOBS if hasattr(one_by_one, name)]
SORTED_JOBS = {
    "top_customers",
    "revenue_by_origin",
    "rating_by_location",
    "largest_payments",
    "payment_type_ranking",
}


def checked(df):
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
    return df


@pytest.fixture(scope="module")
def results(request, spark, hotel):
    """Yield a mapping from each selected job's name to a future of its columns and rows.

    Jobs run concurrently because small jobs spend most of their time waiting. The physical plans
    of the result and of every intermediate table written must pass the scalability check.
    """
    write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args):
        checked(writer._df)
        write_parquet(writer, *args)

    def run_job(name):
        result = checked(JOBS[name](spark, hotel))
        return result.columns, collect_tuples(result)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        pool = ThreadPoolExecutor(max_workers=5)
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_plain_sql(job)]
)
def test_job_matches_plain_sql(results, hotel, name):
    expected_columns, expected = run_sql(hotel, get_plain_sql(JOBS[name]))
    columns, rows = results[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected)
    assert name not in SORTED_JOBS or rows == expected


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_job_matches_row_by_row_reference(results, hotel, name):
    _, rows = results[name].result()
    assert_same_rows(rows, getattr(one_by_one, name)(read_hotel(hotel)))
