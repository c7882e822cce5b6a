WITH kept AS (
    SELECT o.region AS was_in, n.region AS is_in, o.revenue_cents AS was, n.revenue_cents AS now
    FROM old_sales o JOIN sales n USING (order_id)
),
steps(region, step, cents) AS (
    SELECT region, 'opening', revenue_cents FROM old_sales
    UNION ALL SELECT region, 'closing', revenue_cents FROM sales
    UNION ALL SELECT region, 'added', revenue_cents FROM sales ANTI JOIN old_sales USING (order_id)
    UNION ALL
    SELECT region, 'dropped', revenue_cents FROM old_sales ANTI JOIN sales USING (order_id)
    UNION ALL SELECT is_in, 'corrected', now - was FROM kept
    UNION ALL SELECT is_in, 'moved_in', was FROM kept WHERE was_in <> is_in
    UNION ALL SELECT was_in, 'moved_out', was FROM kept WHERE was_in <> is_in
)
SELECT region,
       coalesce(sum(cents) FILTER (step = 'opening'), 0)::BIGINT AS opening_cents,
       coalesce(sum(cents) FILTER (step = 'added'), 0)::BIGINT AS added_cents,
       coalesce(sum(cents) FILTER (step = 'dropped'), 0)::BIGINT AS dropped_cents,
       coalesce(sum(cents) FILTER (step = 'corrected'), 0)::BIGINT AS corrected_cents,
       coalesce(sum(cents) FILTER (step = 'moved_in'), 0)::BIGINT AS moved_in_cents,
       coalesce(sum(cents) FILTER (step = 'moved_out'), 0)::BIGINT AS moved_out_cents,
       coalesce(sum(cents) FILTER (step = 'closing'), 0)::BIGINT AS closing_cents
FROM steps GROUP BY region
