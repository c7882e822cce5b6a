WITH balance AS (
    SELECT 1 AS sign, revenue_cents FROM current_orders
    UNION ALL SELECT -1, revenue_cents FROM facts
)
SELECT check_name, actual::BIGINT AS actual_value, expected::BIGINT AS expected_value,
       actual = expected AS passed
FROM (VALUES
    ('fact_rows', (SELECT count(*) FROM facts), 1220),
    ('revenue_cents', (SELECT coalesce(sum(revenue_cents), 0) FROM facts), 7821134),
    ('customer_versions', (SELECT count(*) FROM customer_history), 66),
    ('raw_sales_rows', (SELECT count(*) FROM order_versions), 1255),
    ('committed_batches', (SELECT count(*) FROM batch_ledger), 2),
    ('missing_customer', (SELECT count(*) FROM current_orders ANTI JOIN facts USING (order_id)), 0),
    ('missing_product',
        (SELECT count(*) FROM current_orders ANTI JOIN products USING (product_id)), 0),
    ('missing_store', (SELECT count(*) FROM current_orders ANTI JOIN stores USING (store_id)), 0),
    ('fact_count', (SELECT abs(coalesce(sum(sign), 0)) FROM balance), 0),
    ('revenue_reconciliation',
        (SELECT abs(coalesce(sum(sign * revenue_cents), 0)) FROM balance), 0),
    ('duplicate_fact', (SELECT count(DISTINCT order_id) FROM (
        FROM facts QUALIFY count(*) OVER (PARTITION BY order_id) > 1)), 0)
) checks(check_name, actual, expected)
ORDER BY check_name
