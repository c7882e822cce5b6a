SELECT upload_id || '/' || kind || '/' || source_name AS path,
       strlen(content) AS size_bytes, sha256(content) AS sha256
FROM store_uploads UNPIVOT (content FOR kind IN (sales_csv AS sales, changes_csv AS changes))
WHERE regexp_matches(source_name, '\.(csv|sql|py)$')
  AND NOT regexp_matches(source_name, 'probe|rollback')
