SELECT order_id, region IS NOT NULL AS found, order_date, quantity, region
FROM (SELECT DISTINCT order_id FROM order_reversals WHERE order_id IS NOT NULL)
LEFT JOIN sales USING (order_id)
