-- rollup_level tells a subtotal from a group whose value really is null.
SELECT
    CAST(grouping(o_orderstatus) + grouping(o_orderpriority) AS INT) AS rollup_level,
    o_orderstatus,
    o_orderpriority,
    count(*) AS c,
    count(DISTINCT o_custkey) AS customers
FROM IDENTIFIER(:orders)
GROUP BY ROLLUP (o_orderstatus, o_orderpriority)
UNION ALL
-- Spark's ROLLUP leaves out the grand total of an empty table.
SELECT 2, NULL, NULL, 0, 0 FROM IDENTIFIER(:orders) HAVING count(*) = 0
