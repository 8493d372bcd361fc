SELECT o_orderkey, o_totalprice
FROM IDENTIFIER(:orders)
ORDER BY o_totalprice DESC NULLS LAST, o_orderkey
LIMIT :places
