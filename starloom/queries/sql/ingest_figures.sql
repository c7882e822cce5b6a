SELECT store_id, loaded_at::DATE AS load_date, count(*) AS row_count,
       count(DISTINCT (order_id, updated_at)) AS versions,
       count(*) FILTER (delay > 7 * 24 * 3600 * 1000000::BIGINT) AS late_rows,
       max(delay // 1000000 - (delay % 1000000 < 0)::INT) AS max_delay_seconds
FROM (SELECT *, epoch_us(loaded_at) - epoch_us(updated_at) AS delay FROM order_versions)
GROUP BY store_id, load_date
