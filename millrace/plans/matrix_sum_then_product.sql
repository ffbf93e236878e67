-- Exact sparse product (a + c) times b.
WITH s AS (SELECT i, j, sum(v)::HUGEINT AS v FROM matrix_cells WHERE matrix IN ('a', 'c') AND v IS NOT NULL GROUP BY i, j),
     b AS (SELECT i, j, sum(v)::HUGEINT AS v FROM matrix_cells WHERE matrix = 'b' AND v IS NOT NULL GROUP BY i, j)
SELECT s.i, b.j AS k, sum(s.v * b.v)::DECIMAL(38,0) AS v
FROM s JOIN b ON s.j = b.i GROUP BY s.i, b.j
