SELECT order_id, customer_id, order_date, row_number() OVER w AS order_seq,
       (sum(revenue_cents) OVER w)::BIGINT AS running_revenue_cents,
       (order_date - lag(order_date) OVER w)::INT AS days_since_previous
FROM current_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
