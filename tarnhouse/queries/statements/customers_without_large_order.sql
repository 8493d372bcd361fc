-- Spark can't split a hot key on the right of an anti join, so each customer is listed once.
WITH big_spenders AS (
    SELECT DISTINCT o_custkey FROM IDENTIFIER(:orders) WHERE o_totalprice > :price
)

SELECT c_custkey
FROM IDENTIFIER(:customer)
WHERE NOT EXISTS (SELECT 1 FROM big_spenders WHERE o_custkey = c_custkey)
