WITH latest AS (
    FROM customer_history QUALIFY valid_from = max(valid_from) OVER (PARTITION BY customer_id)
)
SELECT s.region AS order_region, l.region AS latest_region, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(revenue_cents)::BIGINT AS revenue_cents
FROM sales s JOIN latest l USING (customer_id) GROUP BY s.region, l.region
