-- Product of line-item quantity matrices for return flags A and R.
WITH a AS (SELECT l_suppkey + 1 AS i, l_partkey % 50 + 1 AS j, sum(CAST(l_quantity AS BIGINT))::HUGEINT AS v
           FROM lineitem WHERE l_returnflag = 'A' AND l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL
           GROUP BY 1, 2),
     b AS (SELECT l_partkey % 50 + 1 AS i, CAST(l_linenumber AS BIGINT) AS j, sum(CAST(l_quantity AS BIGINT))::HUGEINT AS v
           FROM lineitem WHERE l_returnflag = 'R' AND l_partkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_quantity IS NOT NULL
           GROUP BY 1, 2)
SELECT a.i, b.j AS k, sum(a.v * b.v)::DECIMAL(38,0) AS v
FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j
