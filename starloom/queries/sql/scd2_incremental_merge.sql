SELECT n.* REPLACE (n.valid_to::VARCHAR AS valid_to), o.valid_to::VARCHAR AS old_valid_to,
       CASE WHEN o.valid_to IS NULL THEN 'inserted' ELSE 'shortened' END AS action
FROM customers n LEFT JOIN old_customers o ON o.customer_key = n.customer_key
WHERE o.valid_to IS DISTINCT FROM n.valid_to
