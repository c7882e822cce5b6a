WITH sound AS (
    SELECT batch_hash FROM order_versions JOIN batch_ledger USING (batch_hash)
    GROUP BY batch_hash, row_count HAVING count(*) = row_count
), removed AS (
    SELECT order_id, count(*) AS removed_rows
    FROM order_versions ANTI JOIN sound USING (batch_hash) GROUP BY order_id
), sides AS (
    SELECT 'old' AS side, * FROM order_versions
    UNION ALL SELECT 'new', * FROM order_versions SEMI JOIN sound USING (batch_hash)
), resolved AS (
    SELECT side, order_id, updated_at, quantity::BIGINT * unit_price_cents AS cents,
        (order_date, customer_id, product_id, store_id, quantity, unit_price_cents, updated_at) AS says
    FROM (
        FROM sides QUALIFY row_number() OVER (
            PARTITION BY side, order_id ORDER BY updated_at DESC, batch_hash DESC) = 1
    ) s
    WHERE order_date < DATE '9999-12-31' AND EXISTS (
        FROM customer_history h WHERE h.customer_id = s.customer_id AND h.valid_from <= s.order_date)
)
SELECT order_id, removed_rows,
    CASE WHEN o.cents IS NOT NULL AND n.cents IS NULL THEN 'deleted'
         WHEN o.cents IS NULL AND n.cents IS NOT NULL THEN 'restored'
         WHEN o.says <> n.says THEN 'reverted' ELSE 'unchanged' END AS action,
    n.updated_at, n.cents AS revenue_cents,
    coalesce(n.cents, 0) - coalesce(o.cents, 0) AS revenue_delta_cents
FROM removed
LEFT JOIN (FROM resolved WHERE side = 'old') o USING (order_id)
LEFT JOIN (FROM resolved WHERE side = 'new') n USING (order_id)
