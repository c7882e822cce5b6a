SELECT delivery_id, column_name, count(*) AS row_count,
       count(*) FILTER (coalesce(value, '') = '') AS missing,
       count(*) FILTER (value <> '' AND CASE
           WHEN column_name = 'order_date' THEN as_date IS NULL
           WHEN column_name = 'updated_at' THEN as_timestamp IS NULL
           WHEN column_name IN ('quantity', 'unit_price_cents') THEN NOT is_integer END)
           AS malformed,
       count(*) FILTER (is_integer AND CASE column_name
           WHEN 'quantity' THEN (as_integer BETWEEN 1 AND 1000000) IS NOT TRUE
           WHEN 'unit_price_cents' THEN (as_integer BETWEEN 0 AND 1000000000) IS NOT TRUE END)
           AS out_of_range,
       count(DISTINCT nullif(value, '')) AS distinct_values,
       coalesce(max(length(value)), 0)::INT AS max_length
FROM (FROM order_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    order_id, order_date, customer_id, product_id, store_id,
    quantity, unit_price_cents, updated_at)))
LEFT JOIN meanings ON text = value
GROUP BY delivery_id, column_name
