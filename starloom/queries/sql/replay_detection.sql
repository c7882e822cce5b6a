SELECT upload_id, batch_hash,
       first_value(upload_id) OVER (PARTITION BY batch_hash ORDER BY received_at, upload_id)
           AS first_upload_id,
       first_upload_id <> upload_id AS is_replay
FROM (SELECT *, sha256(sales_csv || chr(0) || coalesce(changes_csv, '')) AS batch_hash
      FROM store_uploads)
