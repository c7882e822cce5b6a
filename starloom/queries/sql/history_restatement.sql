SELECT order_id, order_date, o.customer_key AS old_customer_key, n.customer_key AS new_customer_key,
       o.region AS old_region, n.region AS new_region, revenue_cents
FROM old_sales o JOIN customers n
  ON n.customer_id = o.customer_id AND n.valid_from <= order_date AND order_date < n.valid_to
WHERE n.valid_from <> o.valid_from
