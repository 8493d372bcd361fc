-- DISTINCT on each side folds a customer's many orders before the shuffle.
SELECT DISTINCT o_custkey FROM IDENTIFIER(:orders) WHERE o_orderstatus = 'F'
INTERSECT
SELECT DISTINCT o_custkey FROM IDENTIFIER(:orders) WHERE o_orderstatus = 'O'
EXCEPT
SELECT c_custkey FROM IDENTIFIER(:customer) WHERE c_acctbal < 0
