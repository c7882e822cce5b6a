SELECT order_date, count(s.revenue_cents) AS staging_orders, count(f.revenue_cents) AS fact_orders,
       coalesce(sum(s.revenue_cents), 0)::BIGINT AS staging_cents,
       coalesce(sum(f.revenue_cents), 0)::BIGINT AS fact_cents,
       abs(staging_cents - fact_cents) AS net_gap_cents,
       sum(abs(coalesce(s.revenue_cents, 0) - coalesce(f.revenue_cents, 0)))::BIGINT
           AS gross_gap_cents
FROM current_orders s FULL JOIN old_sales f USING (order_id, order_date)
GROUP BY order_date
