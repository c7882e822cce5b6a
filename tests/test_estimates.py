"""Validate approximate queries against exact results and models against held-out data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.models import anomalies, correction_risk, demand
from starloom.plans.star import current_orders
from starloom.queries import estimates
from starloom.queries.common import CUTOFF, read_sales
from starloom.queries.sql import with_shared_relations
from starloom.sources.tables import read_table
from starloom.warehouse.known_orders import OrderIdBloomFilter
from tests.support import to_multiset, connect_duckdb


@pytest.fixture(scope="module")
def large_tables(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return connect_duckdb(data_dir).sql(with_shared_relations(query)).fetchall()


def test_active_customers(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT region, date_trunc('month', order_date)::DATE AS month, count(*),
                  count(DISTINCT customer_id) FROM sales GROUP BY region, ROLLUP (month)""",
    )
    estimated = estimates.approx_active_customers(spark, data_dir).collect()
    actual = {row[:3]: row.customers for row in estimated}
    assert set(actual) == {row[:3] for row in expected}
    assert all(
        abs(actual[row[:3]] - row[3]) <= max(0.05 * row[3], 2) for row in expected
    )


def test_order_value_quantiles(spark, data_dir):
    sorted_values_sql = (
        "SELECT region, list_sort(list(revenue_cents)) FROM sales GROUP BY region"
    )
    values = dict(run_exact_query(data_dir, sorted_values_sql))
    actual = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (region, percentile, len(values[region]))
        for region in values
        for percentile in (50, 90, 99)
    )
    for region, percentile, order_count, cents in actual:
        min_rank = bisect_left(values[region], cents) + 1
        max_rank = bisect_right(values[region], cents)
        tolerance = 0.002 * order_count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_keys(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT name, value, count(*) FROM order_versions
           UNPIVOT (value FOR name IN (order_id, customer_id, product_id, store_id))
           GROUP BY ALL""",
    )
    counts = {row[:2]: row[2] for row in expected}
    total_rows = sum(counts.values()) // 4
    actual = {
        row[:2]: row for row in estimates.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.01 * total_rows} <= set(
        actual
    )
    for key, row in actual.items():
        assert counts[key] >= 0.005 * total_rows and row.total_rows == total_rows
        assert abs(row.estimated_rows - counts[key]) <= 0.005 * total_rows


def test_known_order_screen(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT order_id, count(*), order_id IN (SELECT order_id FROM order_versions)
           FROM order_feed WHERE order_id <> '' GROUP BY order_id""",
    )
    actual = {
        r[:2]: r[2]
        for r in estimates.approx_known_order_screen(spark, data_dir).collect()
    }
    assert set(actual) == {row[:2] for row in expected}
    assert all(actual[row[:2]] for row in expected if row[2])
    false_positive_flags = [actual[row[:2]] for row in expected if not row[2]]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags)


def test_bloom_filter_supports_incremental_updates(spark, tmp_path):
    def make_order_ids(start, end):
        return spark.range(start, end).selectExpr("string(id) AS order_id")

    OrderIdBloomFilter(spark, tmp_path).rebuild(
        make_order_ids(0, 5000), capacity=10_000
    )
    OrderIdBloomFilter(spark, tmp_path).add(make_order_ids(5000, 10_000))
    bloom_filter = OrderIdBloomFilter(spark, tmp_path)
    assert (
        bloom_filter.screen(make_order_ids(0, 10_000))
        .where("NOT maybe_stored")
        .isEmpty()
    )
    assert (
        bloom_filter.screen(make_order_ids(10_000, 30_000))
        .where("maybe_stored")
        .count()
        < 200
    )


def test_correction_risk(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT order_id, bool_or(updated_at > first AND updated_at <= first + INTERVAL 30 DAY)
           FROM (SELECT *, min(updated_at) OVER (PARTITION BY order_id) AS first
                 FROM order_versions)
           WHERE first >= TIMESTAMP '2025-07-01' GROUP BY order_id""",
    )
    result = estimates.correction_risk_model(spark, data_dir)
    scored = result.toPandas()
    assert to_multiset(zip(scored.order_id, scored.corrected)) == to_multiset(expected)
    assert scored.risk.between(0, 1).all()
    if len(scored) >= 2000:
        positives = scored.corrected.sum()
        negatives = (~scored.corrected).sum()
        auc = (
            scored.risk.rank()[scored.corrected].mean() - (positives + 1) / 2
        ) / negatives
        assert auc >= 0.7
        assert scored.risk.mean() == pytest.approx(scored.corrected.mean(), abs=0.02)
        assert correction_risk.evaluate(result).first().area_under_roc == pytest.approx(
            auc, 1e-3
        )


def test_correction_risk_has_no_leakage_from_later_versions(
    spark, sample_tables, tmp_path
):
    versions = read_table(spark, sample_tables, "order_versions")
    with_first_update = versions.selectExpr(
        "*", "min(updated_at) OVER (PARTITION BY order_id) AS first"
    )
    known_versions = with_first_update.where(
        "updated_at = first OR date(updated_at) < DATE '2025-07-01'"
    )
    known_versions.write.parquet(str(tmp_path / "order_versions.parquet"))
    full, truncated = (
        estimates.correction_risk_model(spark, path)
        for path in (sample_tables, tmp_path)
    )
    assert (
        truncated.where("corrected").isEmpty() and not full.where("corrected").isEmpty()
    )
    risks = [dict(scored.drop("corrected").collect()) for scored in (full, truncated)]
    assert risks[0] == pytest.approx(risks[1])


def test_demand_forecast(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT region, order_date, count(order_id)
           FROM (SELECT region, DATE '2025-10-01' + unnest(range(28))::INT AS order_date
                 FROM (SELECT DISTINCT region FROM sales WHERE order_date < DATE '2025-10-01'))
           LEFT JOIN sales USING (region, order_date) GROUP BY ALL""",
    )
    forecast = estimates.regional_demand_forecast(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in forecast) == to_multiset(expected)
    assert all(0 <= row.forecast_orders < np.inf for row in forecast)


def test_forecast_beats_baseline_without_data_leakage(spark, large_tables):
    sales = read_sales(spark, large_tables)
    forecast = demand.forecast_regions(sales, CUTOFF, 28)
    errors = demand.forecast_errors(forecast).first()
    assert errors.forecast_error <= 0.75 * errors.baseline_error
    cutoff_forecast = demand.forecast_regions(
        sales.where(F.col("order_date") < CUTOFF), CUTOFF, 28
    )
    assert to_multiset(cutoff_forecast.drop("actual_orders")) == to_multiset(
        forecast.drop("actual_orders")
    )


def test_nowcast(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT store_id, count(*) FILTER (loaded_at < TIMESTAMP '2025-10-01') AS known, count(*)
           FROM (FROM order_versions QUALIFY row_number() OVER (
                     PARTITION BY order_id ORDER BY loaded_at, updated_at, batch_hash) = 1)
           WHERE order_date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
           GROUP BY store_id HAVING known > 0""",
    )
    stores = estimates.late_order_nowcast(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in stores) == to_multiset(expected)
    assert all(row.known_orders <= row.estimated_orders < np.inf for row in stores)


def test_nowcast_beats_known_count_without_data_leakage(spark, large_tables):
    versions = read_table(spark, large_tables, "order_versions")
    month = CUTOFF.replace(month=9)
    nowcast = demand.nowcast_stores(versions, month)
    stores = nowcast.toPandas()
    error = (stores.estimated_orders - stores.final_orders).abs().sum()
    assert error <= 0.6 * (stores.final_orders - stores.known_orders).sum()
    cutoff_nowcast = demand.nowcast_stores(
        versions.where(f"date(loaded_at) < DATE '{CUTOFF}'"), month
    )
    assert to_multiset(cutoff_nowcast.drop("final_orders")) == to_multiset(
        nowcast.drop("final_orders")
    )


def test_customer_segments(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT customer_id, count(*), sum(revenue_cents),
                  max(max(order_date)) OVER () - max(order_date) FROM current_orders GROUP BY 1""",
    )
    customers = estimates.customer_segments(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in customers) == to_multiset(expected)
    labels = np.array([row.segment for row in customers])
    assert set(labels) <= set(range(5))
    if len(customers) >= 1000:
        features = np.log1p(np.array([row[1:4] for row in customers], dtype=float))
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        within_cluster_var = sum(
            features[labels == n].var(axis=0).sum() * np.mean(labels == n)
            for n in range(5)
        )
        assert (
            len(set(labels)) == 5
            and within_cluster_var <= 0.35 * features.var(axis=0).sum()
        )


def test_every_valid_feed_row_gets_an_anomaly_score(spark, data_dir):
    scored = estimates.order_anomaly_model(spark, data_dir).where(
        "score >= 0 AND NOT isnan(score)"
    )
    expected = run_exact_query(data_dir, "SELECT delivery_id, line_no FROM valid_feed")
    assert to_multiset(scored.select("delivery_id", "line_no")) == to_multiset(expected)


def test_detects_data_entry_errors_in_held_out_orders(spark, large_tables):
    orders = current_orders(read_table(spark, large_tables, "order_versions"))
    products = read_table(spark, large_tables, "products")
    profiles = anomalies.OrderProfiles.fit(
        orders.where(F.col("order_date") < CUTOFF), products
    )
    held_out = orders.where(F.col("order_date") >= CUTOFF)

    def get_match_rate(df, condition):
        return (
            profiles.score(df)
            .selectExpr(f"count_if({condition}) / count(*)")
            .first()[0]
        )

    assert get_match_rate(held_out, "is_anomaly") < 0.02
    # Inject synthetic data entry errors.
    for column, error_expr, reason in [
        ("unit_price_cents", "unit_price_cents * 10L", "high_price"),
        ("unit_price_cents", "unit_price_cents div 10", "low_price"),
        ("quantity", "quantity * 111L", "high_quantity"),
    ]:
        assert (
            get_match_rate(
                held_out.withColumn(column, F.expr(error_expr)), f"reason = '{reason}'"
            )
            > 0.95
        )
