"""Tests for sketch estimates against exact results, on inputs large enough to force approximation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, make_source
from tillwatch.domain import CREATED_AT
from tillwatch.history.sql import KEYED_BASE
from tillwatch.reports.estimates import (
    PERCENTILES,
    approx_active_shoppers,
    approx_feature_quantiles,
    approx_heavy_shoppers,
)
from tillwatch.reports.sql import MEASURE_VALUES
from tillwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def large(spark, awkward, tmp_path_factory) -> str:
    """Write a source directory that combines edge-case rows with a large number of synthetic rows."""
    source_dir = tmp_path_factory.mktemp("large")
    history_df = spark.range(80_000, numPartitions=4).selectExpr(
        "id AS order_delivery_id",
        "pmod(xxhash64(id), 30000) AS shopper_id",
        "id % 2 AS region_id",
        f"TIMESTAMP_NTZ '2025-01-01' + INTERVAL 1 MINUTE * id AS {CREATED_AT}",
        "IF(id % 9 = 0, 'oos', 'non-fraud') AS fraud_vector",
        "exp(randn(1) * 3) AS driving_distance_miles",
    )
    # Shopper -1 picks exactly 0.5% of the items, shopper -2 just under 0.4%, and shopper -3 a third.
    shopper_expr = "CASE WHEN id % 200 = 1 THEN -1 WHEN id % 254 = 2 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    items_df = spark.range(200_000, numPartitions=4).selectExpr(
        "id", f"{shopper_expr} AS shopper_id"
    )
    tables = {
        "history_base": (history_df, read_table(spark, awkward, "history_base")),
        "order_items": (
            items_df,
            read_table(spark, awkward, "order_items").filter(F.isnull("shopper_id")),
        ),
    }
    for name, (synthetic_df, edge_case_df) in tables.items():
        synthetic_df.unionByName(edge_case_df, allowMissingColumns=True).write.parquet(
            f"{source_dir}/{name}.parquet"
        )
    return str(source_dir)


def test_quantile_rank_error_is_within_half_a_percent(spark, large):
    non_null_sql = (
        f"FROM ({MEASURE_VALUES}) WHERE region_id IS NOT NULL AND x IS NOT NULL"
    )
    exact = run_sql(
        f"SELECT region_id, feature, list(x) AS xs {non_null_sql} GROUP BY 1, 2", large
    )
    values_by_key = {
        (row["region_id"], row["feature"]): np.array(row["xs"])
        for row in exact.to_pylist()
    }
    estimates = approx_feature_quantiles(spark, large).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, percentile) for key in values_by_key for percentile in PERCENTILES
    )
    for region, feature, percentile, count, estimate in estimates:
        values = values_by_key[region, feature]
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= count * (percentile + 0.5) / 100 + 1
        assert (values <= estimate).sum() >= count * (percentile - 0.5) / 100 - 1


def test_active_shopper_counts_are_within_five_percent(spark, large):
    exact = run_sql(
        f"""
        WITH dated AS (SELECT *, {CREATED_AT}::DATE AS day FROM ({KEYED_BASE}))
        SELECT region_id, span.day, count(*) AS n, count(DISTINCT shopper_id) AS active,
            count(DISTINCT shopper_id) FILTER (fraud_vector <> 'non-fraud') AS fraud
        FROM (SELECT DISTINCT region_id, day FROM dated) AS span JOIN dated USING (region_id)
        WHERE dated.day BETWEEN span.day - 27 AND span.day GROUP BY 1, 2 ORDER BY 1, 2
        """,
        large,
    )
    estimates = sorted(approx_active_shoppers(spark, large).collect())
    for estimate, expected in zip(estimates, exact.to_pylist(), strict=True):
        assert estimate[:3] == (expected["region_id"], expected["day"], expected["n"])
        assert estimate[3:] == pytest.approx(
            (expected["active"], expected["fraud"]), rel=0.05
        )


def test_heavy_shopper_threshold_is_inclusive(spark, large):
    heavy_hitters = {
        row.shopper_id: row[1:] for row in approx_heavy_shoppers(spark, large).collect()
    }
    assert set(heavy_hitters) == {-1, -3}
    assert heavy_hitters[-1] == (pytest.approx(1000, abs=200), 200_000)


def test_empty_items_yield_no_heavy_shoppers(spark):
    assert approx_heavy_shoppers(spark, make_source(spark)).isEmpty()
