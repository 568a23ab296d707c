"""Tests that compare each deterministic job with its reference SQL."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tests.support import assert_matches_sql, write_source
from tillwatch.jobs import JOBS
from tillwatch.operators.skew import MIN_HOT_ROWS_SETTING


def get_reference_sql(job_name: str) -> str | None:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    if importlib.util.find_spec(f"{package}.sql") is None:
        return None
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper(), None)


JOBS_BY_INPUT = {
    "awkward": [name for name in JOBS if get_reference_sql(name)],
    "samples": [
        "training_table_full",
        "history_feature_table",
        "known_fraud_history",
        "shopper_handover_groups",
    ],
    "empty": [
        "history_feature_table",
        "source_key_audit",
        "label_leakage_report",
        "feature_correlations",
    ],
    "hot": [
        "training_table_full",
        "history_feature_table",
        "known_fraud_history",
        "lookback_distinct_deliveries",
        "time_since_last_fraud",
        "store_picking_lookback",
        "label_delay_percentiles",
        "feature_separation",
        "shopper_mismatch_audit",
        "new_delivery_history",
    ],
}


@pytest.fixture(scope="module")
def sources(request, awkward, tmp_path_factory) -> dict[str, str]:
    source_dirs = {
        "awkward": awkward,
        "hot": awkward,
        "empty": write_source(tmp_path_factory.mktemp("empty")),
    }
    with suppress(pytest.skip.Exception):
        source_dirs["samples"] = request.getfixturevalue("samples")
    return source_dirs


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Run the selected cases concurrently, since query planning dominates the runtime on such small inputs."""
    skew_session = spark.newSession()
    skew_session.conf.set(MIN_HOT_ROWS_SETTING, 20)

    def run_job(rows: str, name: str):
        return JOBS[name](
            skew_session if rows == "hot" else spark, sources[rows]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["rows"], case["name"]): pool.submit(run_job, **case)
            for case in selected_cases
            if case["rows"] in sources
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("rows", "name"),
    [(rows, name) for rows, names in JOBS_BY_INPUT.items() for name in names],
)
def test_job_matches_reference_sql(results, sources, rows, name):
    if rows not in sources:
        pytest.skip("there are no sample tables")
    assert_matches_sql(
        results[rows, name].result(), get_reference_sql(name), sources[rows]
    )
