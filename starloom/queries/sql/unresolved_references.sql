SELECT order_id, 'missing_customer' AS check_name, customer_id AS missing_id,
       customer_id IN (SELECT customer_id FROM customer_history) AS id_known, revenue_cents
FROM current_orders ANTI JOIN facts USING (order_id)
UNION ALL
SELECT order_id, 'missing_product', product_id, false, revenue_cents
FROM current_orders ANTI JOIN products USING (product_id)
UNION ALL
SELECT order_id, 'missing_store', store_id, false, revenue_cents
FROM current_orders ANTI JOIN stores USING (store_id)
