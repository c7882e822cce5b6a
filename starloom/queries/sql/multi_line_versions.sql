WITH lines AS (
    SELECT l_orderkey, l_linenumber, count(*) AS row_count, count(DISTINCT l_shipdate) AS versions,
           count(DISTINCT (l_shipdate, l_partkey, l_suppkey, l_quantity)) > versions AS conflicted,
           arg_max(struct_pack(l_partkey, l_suppkey, l_quantity), l_shipdate) AS newest
    FROM lineitem WHERE l_linenumber IS NOT NULL AND l_shipdate IS NOT NULL
    GROUP BY l_orderkey, l_linenumber
)
SELECT * EXCLUDE (newest), unnest(CASE WHEN NOT conflicted THEN newest END) FROM lines
