SELECT * EXCLUDE (loaded_at) FROM order_versions SEMI JOIN order_feed USING (order_id)
