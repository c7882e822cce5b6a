WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from)
              - row_number() OVER (PARTITION BY customer_id, region ORDER BY valid_from) AS stay
    FROM customers
),
stays AS (
    SELECT customer_id, region, min(valid_from) AS valid_from, max(valid_to) AS valid_to,
           count(*) AS records
    FROM numbered GROUP BY customer_id, region, stay
)
SELECT customer_id, valid_from, valid_to::VARCHAR AS valid_to, region,
       lag(region) OVER (PARTITION BY customer_id ORDER BY valid_from) AS previous_region, records
FROM stays
