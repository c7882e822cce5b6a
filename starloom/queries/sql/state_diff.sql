SELECT 'before' AS side, * FROM (FROM old_facts EXCEPT FROM facts)
UNION ALL
SELECT 'after', * FROM (FROM facts EXCEPT FROM old_facts)
