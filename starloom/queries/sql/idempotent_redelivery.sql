WITH redelivered AS (
    SELECT order_id FROM valid_feed f JOIN stored_rows s USING (order_id, updated_at)
    GROUP BY delivery_id, line_no, order_id HAVING bool_and(f.payload = s.payload)
)
SELECT order_id, raw_rows_before, redelivered_rows,
       raw_rows_before + redelivered_rows AS raw_rows_after, updated_at, revenue_cents
FROM (SELECT order_id, count(*) AS redelivered_rows FROM redelivered GROUP BY order_id)
JOIN (SELECT order_id, count(*) AS raw_rows_before FROM order_versions GROUP BY order_id)
    USING (order_id)
JOIN current_orders USING (order_id)
