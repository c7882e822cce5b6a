WITH reversals AS (SELECT DISTINCT * FROM order_reversals WHERE occurred_at IS NOT NULL),
remaining AS (
    SELECT o.*, greatest(0, least(o.quantity, (
               SELECT coalesce(sum(e.quantity), 0) FROM reversals e
               WHERE e.order_id = o.order_id AND kind = 'return' AND e.quantity > 0))) AS returned
    FROM current_orders o
    WHERE NOT EXISTS (
        FROM reversals e
        WHERE e.order_id = o.order_id AND kind = 'delete' AND occurred_at >= updated_at)
)
SELECT order_id, quantity, returned::INT AS returned_quantity,
       ((quantity - returned) * unit_price_cents)::BIGINT AS net_revenue_cents
FROM remaining
