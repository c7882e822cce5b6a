WITH known(column_name, id) AS (
    SELECT 'customer_id', customer_id FROM customer_history
    UNION SELECT 'product_id', product_id FROM products
    UNION SELECT 'store_id', store_id FROM stores
),
bad AS (
    SELECT column_name, id, count(*) AS row_count
    FROM (FROM order_versions UNPIVOT (id FOR column_name IN (customer_id, product_id, store_id)))
    ANTI JOIN known USING (column_name, id)
    GROUP BY column_name, id
)
SELECT b.column_name, b.id AS bad_id, row_count, count(k.id) AS candidates,
       CASE WHEN candidates = 1 THEN min(k.id) END AS suggested_id
FROM bad b LEFT JOIN known k
  ON k.column_name = b.column_name
 AND upper(regexp_replace(k.id, '[^A-Za-z0-9]', '', 'g'))
     = upper(regexp_replace(b.id, '[^A-Za-z0-9]', '', 'g'))
GROUP BY b.column_name, b.id, row_count
