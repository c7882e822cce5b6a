SELECT order_id, updated_at, count(DISTINCT payload) AS payloads, count(line_no) AS feed_rows,
       count(batch_hash) > 0 AS is_stored
FROM (FROM valid_feed UNION ALL BY NAME FROM stored_rows)
GROUP BY order_id, updated_at HAVING payloads > 1 AND feed_rows > 0
