WITH days AS (
    SELECT unnest(generate_series(DATE '2024-02-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE
           AS as_of
),
orders_then AS (
    FROM days JOIN order_versions ON loaded_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, order_id ORDER BY updated_at DESC, batch_hash DESC) = 1
),
history_then AS (
    SELECT *, lead(valid_from, 1, DATE '9999-12-31')
                  OVER (PARTITION BY as_of, customer_id ORDER BY valid_from) AS valid_to
    FROM days JOIN customer_history ON loaded_at < as_of
)
SELECT o.as_of, region, count(*) AS orders,
       sum(quantity::BIGINT * unit_price_cents)::BIGINT AS revenue_cents,
       dense_rank() OVER (PARTITION BY o.as_of ORDER BY revenue_cents DESC) AS revenue_rank
FROM orders_then o JOIN history_then h
  ON h.as_of = o.as_of AND h.customer_id = o.customer_id
 AND valid_from <= order_date AND order_date < valid_to
GROUP BY o.as_of, region
