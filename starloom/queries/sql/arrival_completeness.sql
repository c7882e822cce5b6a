WITH delays AS (
    SELECT c.order_date, min(v.loaded_at)::DATE - c.order_date AS to_arrive,
           (min(v.loaded_at) FILTER (v.updated_at = c.updated_at))::DATE - c.order_date AS to_settle
    FROM current_orders c JOIN order_versions v USING (order_id) GROUP BY order_id, c.order_date
)
SELECT date_trunc('month', order_date)::DATE AS month_start, within_days, count(*) AS orders,
       count(*) FILTER (to_arrive <= within_days) AS arrived,
       count(*) FILTER (to_settle <= within_days) AS settled
FROM (SELECT *, unnest([1, 7, 30, 90]) AS within_days FROM delays)
GROUP BY month_start, within_days
