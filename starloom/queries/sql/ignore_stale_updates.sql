SELECT DISTINCT v.order_id, v.updated_at, v.batch_hash, v.quantity AS stale_quantity,
       c.updated_at AS current_updated_at, c.quantity AS current_quantity
FROM order_versions v JOIN current_orders c ON c.order_id = v.order_id
WHERE EXISTS (FROM order_versions e WHERE e.order_id = v.order_id
              AND e.updated_at > v.updated_at AND e.loaded_at < v.loaded_at)
