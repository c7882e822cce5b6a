WITH priced AS (FROM current_orders WHERE unit_price_cents > 0),
medians AS (
    SELECT product_id, list_sort(list(unit_price_cents))[(count(*) + 1) // 2] AS median_price_cents
    FROM priced GROUP BY product_id HAVING count(*) >= 5
)
SELECT order_id, product_id, unit_price_cents, median_price_cents,
       CASE WHEN unit_price_cents >= 10::BIGINT * median_price_cents THEN 'high'
            WHEN 10::BIGINT * unit_price_cents <= median_price_cents THEN 'low' END AS direction
FROM priced JOIN medians USING (product_id) WHERE direction IS NOT NULL
