-- 1995 customers, marked by whether they also ordered in 1996.
WITH r AS (SELECT DISTINCT o_custkey FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate >= TIMESTAMP '1995-01-01' AND o_orderdate < TIMESTAMP '1996-01-01'),
     t AS (SELECT DISTINCT o_custkey FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate >= TIMESTAMP '1996-01-01' AND o_orderdate < TIMESTAMP '1997-01-01')
SELECT r.o_custkey, CASE WHEN t.o_custkey IS NULL THEN 'only_1995' ELSE 'both' END AS kind
FROM r LEFT JOIN t ON r.o_custkey = t.o_custkey
