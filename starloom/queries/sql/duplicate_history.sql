WITH records AS (
    SELECT delivery_id, customer_id, valid_from, region, true AS incoming FROM valid_changes
    UNION ALL
    SELECT delivery_id, customer_id, valid_from, region, false
    FROM (SELECT DISTINCT delivery_id, customer_id, valid_from FROM valid_changes)
    JOIN customer_history USING (customer_id, valid_from)
)
SELECT delivery_id, customer_id, valid_from, count(*) FILTER (incoming) AS incoming_rows,
       count(*) FILTER (NOT incoming) AS stored_rows, count(DISTINCT region) AS regions
FROM records GROUP BY delivery_id, customer_id, valid_from HAVING count(*) > 1
