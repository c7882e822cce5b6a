SELECT order_id, count(*) AS row_count, count(DISTINCT v.updated_at) AS versions,
       count(DISTINCT v.batch_hash) AS batches,
       (sum(v.quantity::BIGINT * v.unit_price_cents) - c.revenue_cents)::BIGINT AS overstated_cents
FROM order_versions v JOIN current_orders c USING (order_id)
GROUP BY order_id, c.revenue_cents HAVING row_count > 1
