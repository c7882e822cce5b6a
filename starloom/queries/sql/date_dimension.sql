SELECT order_date AS date_key, year(order_date)::INT AS calendar_year,
       month(order_date)::INT AS calendar_month, day(order_date)::INT AS day_of_month
FROM current_orders GROUP BY order_date
