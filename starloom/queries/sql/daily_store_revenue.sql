SELECT store_id, order_date, count(*) AS orders, sum(revenue_cents)::BIGINT AS revenue_cents
FROM current_orders GROUP BY store_id, order_date
