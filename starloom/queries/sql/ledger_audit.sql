SELECT batch_hash, source_name, row_count AS declared_rows, count(order_id) AS stored_rows,
       CASE WHEN row_count IS NULL THEN 'unregistered'
            WHEN count(order_id) = 0 THEN 'rows_lost' ELSE 'count_mismatch' END AS problem
FROM batch_ledger FULL JOIN order_versions USING (batch_hash)
GROUP BY batch_hash, source_name, row_count HAVING row_count IS DISTINCT FROM count(order_id)
