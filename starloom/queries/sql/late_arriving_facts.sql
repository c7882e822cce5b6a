WITH arrivals AS (
    SELECT order_id, min(loaded_at)::DATE AS arrival_day FROM order_versions GROUP BY order_id
)
SELECT order_id, order_date, (arrival_day - order_date)::INT AS days_late, s.region,
       h.region AS region_on_arrival, h.region <> s.region AS moved, revenue_cents
FROM (FROM sales JOIN arrivals USING (order_id)) s
ASOF JOIN customer_history h ON h.customer_id = s.customer_id AND s.arrival_day >= h.valid_from
WHERE days_late > 30
