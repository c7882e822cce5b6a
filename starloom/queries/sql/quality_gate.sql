WITH offered AS (
    FROM valid_feed SEMI JOIN deliveries USING (delivery_id)
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id, order_id ORDER BY updated_at DESC, line_no DESC) = 1
),
unresolved AS (
    FROM offered o
    WHERE order_date = DATE '9999-12-31'
       OR NOT EXISTS (FROM customer_history h
                      WHERE h.customer_id = o.customer_id AND valid_from <= order_date)
      AND NOT EXISTS (FROM valid_changes c
                      WHERE c.delivery_id = o.delivery_id AND c.customer_id = o.customer_id
                        AND valid_from <= order_date)
),
amounts(delivery_id, check_name, amount) AS (
    SELECT delivery_id, unnest(['missing_customer', 'fact_count', 'revenue_reconciliation']),
           unnest([1, 1, quantity::BIGINT * unit_price_cents])
    FROM unresolved
    UNION ALL
    SELECT delivery_id, 'missing_product', 1 FROM offered ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT delivery_id, 'missing_store', 1 FROM offered ANTI JOIN stores USING (store_id)
)
SELECT delivery_id, check_name, sum(amount)::BIGINT AS failures
FROM amounts GROUP BY delivery_id, check_name HAVING failures <> 0
