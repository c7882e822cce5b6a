WITH versions AS (
    SELECT *, quantity::BIGINT * unit_price_cents AS revenue_cents,
           min(loaded_at) OVER (PARTITION BY order_id, updated_at) AS first_loaded_at
    FROM order_versions
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY batch_hash DESC) = 1
)
SELECT order_id, updated_at, row_number() OVER w AS version_no,
       lead(updated_at) OVER w AS superseded_at, first_loaded_at,
       CASE WHEN version_no > 1 THEN concat_ws(',',
           CASE WHEN order_date <> lag(order_date) OVER w THEN 'order_date' END,
           CASE WHEN customer_id <> lag(customer_id) OVER w THEN 'customer_id' END,
           CASE WHEN product_id <> lag(product_id) OVER w THEN 'product_id' END,
           CASE WHEN store_id <> lag(store_id) OVER w THEN 'store_id' END,
           CASE WHEN quantity <> lag(quantity) OVER w THEN 'quantity' END,
           CASE WHEN unit_price_cents <> lag(unit_price_cents) OVER w THEN 'unit_price_cents' END)
       END AS changed_columns,
       revenue_cents - lag(revenue_cents, 1, 0) OVER w AS revenue_delta_cents
FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
