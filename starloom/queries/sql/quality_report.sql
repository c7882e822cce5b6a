WITH upserted AS (FROM facts UNION ALL FROM old_facts ANTI JOIN facts USING (order_id)),
balance AS (
    SELECT 1 AS sign, revenue_cents FROM current_orders
    UNION ALL SELECT -1, revenue_cents FROM upserted
)
SELECT check_name, failures::BIGINT AS failures FROM (VALUES
    ('missing_customer', (SELECT count(*) FROM current_orders ANTI JOIN facts USING (order_id))),
    ('missing_product',
        (SELECT count(*) FROM current_orders ANTI JOIN products USING (product_id))),
    ('missing_store', (SELECT count(*) FROM current_orders ANTI JOIN stores USING (store_id))),
    ('fact_count', (SELECT abs(coalesce(sum(sign), 0)) FROM balance)),
    ('revenue_reconciliation', (SELECT abs(coalesce(sum(sign * revenue_cents), 0)) FROM balance)),
    ('duplicate_fact', (SELECT count(DISTINCT order_id) FROM (
        FROM upserted QUALIFY count(*) OVER (PARTITION BY order_id) > 1)))
) checks(check_name, failures)
