SELECT region, product_id, category, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(revenue_cents)::BIGINT AS revenue_cents,
       dense_rank() OVER (PARTITION BY region ORDER BY sum(revenue_cents) DESC) AS revenue_rank
FROM sales LEFT JOIN products USING (product_id)
GROUP BY region, product_id, category QUALIFY revenue_rank <= 10
