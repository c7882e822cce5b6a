SELECT * REPLACE (valid_to::VARCHAR AS valid_to) FROM customers
