SELECT n.*, CASE WHEN o.order_id IS NULL THEN 'inserted'
                 WHEN o = n THEN 'unchanged' ELSE 'updated' END AS action
FROM facts n LEFT JOIN old_facts o ON o.order_id = n.order_id
UNION ALL
SELECT *, 'kept' FROM old_facts ANTI JOIN facts USING (order_id)
