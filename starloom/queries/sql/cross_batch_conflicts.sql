SELECT delivery_id, line_no, f.order_id, f.updated_at,
       concat_ws(',',
           CASE WHEN bool_or(f.order_date <> s.order_date) THEN 'order_date' END,
           CASE WHEN bool_or(f.customer_id <> s.customer_id) THEN 'customer_id' END,
           CASE WHEN bool_or(f.product_id <> s.product_id) THEN 'product_id' END,
           CASE WHEN bool_or(f.store_id <> s.store_id) THEN 'store_id' END,
           CASE WHEN bool_or(f.quantity <> s.quantity) THEN 'quantity' END,
           CASE WHEN bool_or(f.unit_price_cents <> s.unit_price_cents) THEN 'unit_price_cents' END)
           AS differing_columns,
       bool_or(c.updated_at > f.updated_at) AS superseded
FROM valid_feed f
JOIN stored_rows s ON s.order_id = f.order_id AND s.updated_at = f.updated_at
JOIN current_orders c ON c.order_id = f.order_id
WHERE f.payload <> s.payload
GROUP BY delivery_id, line_no, f.order_id, f.updated_at
