WITH days AS (
    SELECT store_id, order_date, store_name, count(*) AS orders,
           sum(revenue_cents)::BIGINT AS revenue_cents
    FROM current_orders JOIN stores USING (store_id) GROUP BY store_id, order_date, store_name
)
SELECT d.*,
       (sum(e.revenue_cents) FILTER (d.order_date - e.order_date < 7))::BIGINT AS revenue_7d_cents,
       sum(e.revenue_cents)::BIGINT AS revenue_28d_cents
FROM days d JOIN days e ON e.store_id = d.store_id AND d.order_date - e.order_date BETWEEN 0 AND 27
GROUP BY ALL
