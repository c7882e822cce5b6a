SELECT (SELECT count(*) FROM order_versions) AS raw_sales_rows,
       (SELECT count(*) FROM customer_history) AS customer_versions,
       (SELECT count(*) FROM batch_ledger) AS committed_batches,
       count(*) AS fact_rows, coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM facts
