WITH flagged AS (
    SELECT *,
           order_id IN (SELECT order_id FROM order_versions
                        WHERE loaded_at >= TIMESTAMP '2025-10-01') AS by_order,
           customer_id IN (SELECT customer_id FROM customer_history
                           WHERE loaded_at >= TIMESTAMP '2025-10-01') AS by_customer
    FROM current_orders
)
SELECT order_id,
       CASE WHEN NOT by_customer THEN 'order' WHEN NOT by_order THEN 'customer' ELSE 'both' END
           AS cause,
       o.order_date AS date_key, f.customer_key, o.revenue_cents, o.updated_at
FROM flagged o LEFT JOIN facts f USING (order_id) WHERE by_order OR by_customer
