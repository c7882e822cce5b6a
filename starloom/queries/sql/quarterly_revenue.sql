SELECT date_trunc('quarter', order_date)::DATE AS period_start, region, category,
       count(*) AS orders, sum(revenue_cents)::BIGINT AS revenue_cents
FROM sales LEFT JOIN products USING (product_id)
GROUP BY period_start, region, category
