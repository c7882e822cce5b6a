SELECT o.order_id, o.order_date, o.customer_id, s.customer_key, s.region, s.valid_from,
       category, store_name, o.revenue_cents
FROM current_orders o
LEFT JOIN sales s ON s.order_id = o.order_id
LEFT JOIN products p ON p.product_id = o.product_id
LEFT JOIN stores t ON t.store_id = o.store_id
