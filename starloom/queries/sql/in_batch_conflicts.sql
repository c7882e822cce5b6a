SELECT delivery_id, order_id, updated_at, count(DISTINCT payload) AS payloads,
       count(*) AS row_count, min(line_no) AS first_line_no
FROM valid_feed GROUP BY delivery_id, order_id, updated_at HAVING payloads > 1
