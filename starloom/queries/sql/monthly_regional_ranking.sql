WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, region, count(*) AS orders,
           sum(revenue_cents)::BIGINT AS revenue_cents
    FROM sales GROUP BY month_start, region
)
SELECT m.*,
       dense_rank() OVER (PARTITION BY m.month_start ORDER BY m.revenue_cents DESC) AS revenue_rank,
       m.revenue_cents / nullif(sum(m.revenue_cents) OVER (PARTITION BY m.month_start), 0)
           AS revenue_share,
       m.revenue_cents - coalesce(p.revenue_cents, 0) AS change_cents
FROM months m
LEFT JOIN months p ON p.region = m.region AND p.month_start + INTERVAL 1 MONTH = m.month_start
