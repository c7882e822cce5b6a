SELECT grouping(calendar_year, region, category, store_id)::INT AS rolled_up,
       calendar_year, region, category, store_id, count(*) AS orders,
       sum(quantity)::BIGINT AS units, sum(revenue_cents)::BIGINT AS revenue_cents
FROM (SELECT *, year(order_date)::INT AS calendar_year
      FROM sales LEFT JOIN products USING (product_id))
GROUP BY CUBE (calendar_year, region, category, store_id) HAVING count(*) > 0
