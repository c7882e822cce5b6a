SELECT row_number() OVER (ORDER BY order_id) AS row_no, * FROM facts ORDER BY row_no
