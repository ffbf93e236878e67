-- Cell-wise a + c.
SELECT i, j, sum(v)::BIGINT AS v FROM matrix_cells
WHERE matrix IN ('a', 'c') AND v IS NOT NULL GROUP BY i, j
