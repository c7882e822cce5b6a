SELECT region, count(*) AS orders, sum(revenue_cents)::BIGINT AS revenue_cents,
       dense_rank() OVER (ORDER BY sum(revenue_cents) DESC) AS revenue_rank
FROM sales GROUP BY region ORDER BY revenue_rank, region
