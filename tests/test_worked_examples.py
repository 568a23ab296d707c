"""Test jobs against hand-calculated results that are independent of any SQL implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import write_source
from tests.worked_examples import EXAMPLES, FEBRUARY
from tillwatch.audits.deliveries import CLEAN, QUARANTINE, delivery_validation
from tillwatch.domain import DELIVERY_ID, SHOPPER_ID
from tillwatch.history.shopper import FEATURE_COLUMNS
from tillwatch.jobs import JOBS
from tillwatch.plans.snapshots import shopper_feature_snapshot
from tillwatch.sources.store import VersionedTable


def normalize_rows(rows: list[tuple]) -> list[tuple]:
    def normalize_value(value: object) -> object:
        return round(value, 9) + 0.0 if type(value) in (int, float) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by job name."""
    examples_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        example = EXAMPLES[name]
        result_df = JOBS[name](
            spark,
            write_source(examples_dir / name, **example.tables),
            **example.options
        )
        return (
            result_df.filter(example.where).select(*example.columns.split()).collect()
        )

    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_job_gives_the_worked_result"
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_example, name)
            for name in (item.callspec.params["name"] for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_gives_the_worked_result(results, name):
    assert normalize_rows(results[name].result()) == normalize_rows(
        EXAMPLES[name].expected
    )


def test_validation_writes_each_delivery_once_as_clean_or_quarantined(spark, tmp_path):
    delivery_validation(
        spark,
        write_source(tmp_path, **EXAMPLES["delivery_validation"].tables),
        tmp_path / "target",
    )
    table = VersionedTable(spark, tmp_path / "target")
    assert [
        (row[DELIVERY_ID], row.broken_rules) for row in table.read([CLEAN]).collect()
    ] == [(4, [])]
    assert sorted(row[DELIVERY_ID] for row in table.read([QUARANTINE]).collect()) == [
        1,
        2,
        3,
    ]
    assert table.read().count() == 4


def test_snapshot_writes_one_row_per_shopper_as_of_run_date(spark, tmp_path):
    source = write_source(tmp_path, **EXAMPLES["shopper_feature_snapshot"].tables)
    shopper_feature_snapshot(spark, source, tmp_path / "target", run_date=FEBRUARY)
    table = VersionedTable(spark, tmp_path / "target")
    assert (
        table.read().columns == [SHOPPER_ID, *FEATURE_COLUMNS]
        and "2025-02-01" in table.version().description
    )
    assert sorted(table.read().select(SHOPPER_ID, "num_orders_7_days").collect()) == [
        (7, 1),
        (8, 0),
    ]
