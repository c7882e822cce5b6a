WITH known AS (FROM valid_feed UNION ALL BY NAME FROM stored_rows),
faults AS (
    SELECT f.*,
           CASE WHEN EXISTS (FROM known k WHERE k.order_id = f.order_id
                             AND k.updated_at = f.updated_at AND k.payload <> f.payload)
                     THEN 'conflict'
                WHEN product_id NOT IN (SELECT product_id FROM products)
                  OR store_id NOT IN (SELECT store_id FROM stores)
                  OR NOT EXISTS (FROM customers c WHERE c.customer_id = f.customer_id
                                 AND valid_from <= order_date AND order_date < valid_to)
                     THEN 'unknown_reference' END AS fault
    FROM valid_feed f
),
accepted AS (FROM faults WHERE fault IS NULL UNION ALL BY NAME FROM stored_rows)
SELECT delivery_id, line_no, order_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN EXISTS (FROM known k WHERE k.order_id = f.order_id AND k.updated_at = f.updated_at
                         AND (k.batch_hash IS NOT NULL
                              OR (k.delivery_id, k.line_no) < (f.delivery_id, f.line_no)))
                 THEN 'repeat'
            WHEN EXISTS (FROM accepted a WHERE a.order_id = f.order_id
                         AND a.updated_at > f.updated_at) THEN 'stale'
            ELSE 'applied' END AS disposition
FROM faults f
UNION ALL
SELECT delivery_id, line_no, order_id, 'invalid' FROM judged_feed WHERE reason IS NOT NULL
