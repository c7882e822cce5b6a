WITH arrivals AS (
    SELECT batch_hash, order_id, updated_at, loaded_at, count(*) AS copies
    FROM order_versions GROUP BY ALL
),
judged AS (
    SELECT a.batch_hash, a.copies,
           CASE WHEN count(e.order_id) = 0 THEN 'first_seen'
                WHEN bool_or(e.updated_at = a.updated_at) THEN 'redelivered'
                WHEN bool_or(e.updated_at > a.updated_at) THEN 'stale'
                ELSE 'corrections' END AS kind
    FROM arrivals a LEFT JOIN arrivals e ON e.order_id = a.order_id AND e.loaded_at < a.loaded_at
    GROUP BY a.batch_hash, a.order_id, a.updated_at, a.copies
)
SELECT batch_hash, sum(copies)::BIGINT AS row_count, row_count - count(*) AS repeats,
       count(*) FILTER (kind = 'first_seen') AS first_seen,
       count(*) FILTER (kind = 'redelivered') AS redelivered,
       count(*) FILTER (kind = 'stale') AS stale,
       count(*) FILTER (kind = 'corrections') AS corrections
FROM judged GROUP BY batch_hash
