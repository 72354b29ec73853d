"""Tests that every job with an exactly specified result matches its SQL spec."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tellerlake import sql_specs
from tellerlake.jobs import all_jobs
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    physical_plan,
    shared_data_dir,
    run_sql_spec,
    collect_sorted_tuples,
    write_inputs,
)

JOBS = all_jobs()
SPECIFIED = [name for name in JOBS if name in sql_specs.names()]

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module", params=["odd_rows", "sf0.01"])
def data_dir(request, tmp_path_factory):
    if request.param == "odd_rows":
        return write_inputs(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        )
    return shared_data_dir(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on inputs this small."""

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df, result_df.toArrow()

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name)
        for name in dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SPECIFIED)
def test_job_matches_sql_spec(data_dir, outcomes, name):
    result_df, arrow_table = outcomes[name].result()
    assert not UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(result_df))
    assert arrow_table.num_rows > 0
    assert_same_rows(arrow_table, run_sql_spec(data_dir, name))


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("approx_heavy_customers", 0),
        ("behaviour_segments", 0),
        ("customer_detail", 0),
        ("customer_identity_clusters", 0),
        ("daily_volume_forecast", 56),
        ("expectation_metrics", 24),
        ("feed_profile", 22),
        ("risk_segment_model", 0),
        ("scd1_customers", 0),
        ("segment_cube", 0),
    ],
)
def test_job_handles_empty_input(spark, tmp_path, name, row_count):
    assert (
        len(collect_sorted_tuples(JOBS[name](spark, write_inputs(tmp_path))))
        == row_count
    )


def test_kpis_are_zero_or_null_without_customers(spark, tmp_path):
    assert collect_sorted_tuples(
        JOBS["dashboard_kpis"](spark, write_inputs(tmp_path))
    ) == [(0, 0, 0, None, None, None)]
