"""Compare each job that has an exact result with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from stockwarden.cli import discover_batch_jobs
from stockwarden.plans.jobs import full_refresh
from stockwarden.statements import build_statement, statement_names
from tests.feeds import generate_random_feeds, write_feeds
from tests.support import assert_same_rows, physical_plan, run_sql

JOBS = discover_batch_jobs()
EXACT_JOBS = [name for name in JOBS if name in statement_names()]

# Together, these jobs cover every optimization used when building from raw feeds.
OPTIMIZED_JOBS = [
    "buyer_action_list",
    "recon_inventory",
    "policy_reorder",
    "validate_fanout",
    "sales_by_category_asof",
]


def run_job(spark, folder, name):
    """Run a job and return its rows, the expected rows (None without a reference query) and its physical plan."""
    result_df = JOBS[name](spark, folder)
    return (
        result_df.toArrow(),
        run_sql(folder, build_statement(name)) if name in EXACT_JOBS else None,
        physical_plan(result_df),
    )


@contextmanager
def running(request, spark, folder):
    """Submit the selected tests' jobs to a thread pool and yield their futures by job name."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, spark, folder, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    with running(request, spark, sample_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def tangled_runs(request, spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    folder = write_feeds(
        tmp_path_factory.mktemp("tangled-build"), **generate_random_feeds()
    )
    full_refresh(session, folder, folder)
    with running(request, session, folder) as futures:
        yield futures


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    folder = write_feeds(tmp_path_factory.mktemp("empty-build"))
    full_refresh(spark, folder, folder)
    with running(request, spark, folder) as futures:
        yield futures


@pytest.fixture(scope="module", params=["tangled", "empty", "odd"])
def raw_runs(request, spark, data_dir, tangled_dir, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_dirs = {
        "tangled": tangled_dir,
        "empty": write_feeds(tmp_path_factory.mktemp("empty")),
        "odd": f"{data_dir}/odd",
    }
    if not Path(input_dirs[request.param]).is_dir():
        pytest.skip("The sample with nulls and repeats is not there")
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, session, input_dirs[request.param], name)
            for name in OPTIMIZED_JOBS
        }


@pytest.mark.parametrize("name", OPTIMIZED_JOBS)
def test_matches_sql_on_edge_case_raw_feeds_without_broadcast_joins(raw_runs, name):
    assert_same_rows(*raw_runs[name].result()[:2])


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_raw_sample(sample_runs, name):
    actual, expected, plan = sample_runs[name].result()
    assert_same_rows(actual, expected)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_materialized_random_data_without_broadcast_joins(
    tangled_runs, name
):
    actual, expected, _ = tangled_runs[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_feeds(empty_runs, name):
    actual, expected, _ = empty_runs[name].result()
    assert_same_rows(
        actual, actual.schema.empty_table() if expected is None else expected
    )
