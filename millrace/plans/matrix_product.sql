-- Exact sparse product a times b.
WITH a AS (SELECT i, j, sum(v)::HUGEINT AS v FROM matrix_cells WHERE matrix = 'a' AND v IS NOT NULL GROUP BY i, j),
     b AS (SELECT i, j, sum(v)::HUGEINT AS v FROM matrix_cells WHERE matrix = 'b' AND v IS NOT NULL GROUP BY i, j)
SELECT a.i, b.j AS k, sum(a.v * b.v)::DECIMAL(38,0) AS v
FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j
