"""Tests that every batch job expressible in SQL matches its reference query."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from foldwise.plans import (
    evaluation,
    evaluation_sql,
)
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_tables, request) -> dict:
    """Return a future for each selected job. Jobs mostly wait on tables this small, so they run concurrently."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "awkward_results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, awkward_tables).toArrow(), job)
            for job in jobs
        }


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, medium_tables):
    predictions = (
        run_sql(medium_tables, evaluation_sql.PREDICTIONS_WITH_TARGETS)
        .to_pandas()
        .dropna()
    )
    errors_by_run = {
        run_id: sorted(values)
        for run_id, values in predictions.groupby("run_id")["error"]
    }
    result = evaluation.error_quantiles_approx(spark, medium_tables).collect()
    assert {row.run_id: row.n for row in result} == {
        run_id: len(values) for run_id, values in errors_by_run.items()
    }
    for run_id, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                errors_by_run[run_id][min_rank - 1] - 1e-9
                <= estimate
                <= errors_by_run[run_id][max_rank - 1] + 1e-9
            )
