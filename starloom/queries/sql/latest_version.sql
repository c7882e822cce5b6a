SELECT * EXCLUDE (batch_hash, loaded_at, revenue_cents) FROM current_orders
