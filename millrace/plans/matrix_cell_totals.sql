-- One row per (matrix, i, j): summed value and triple count.
SELECT matrix, i, j, sum(v)::BIGINT AS v, count(*)::BIGINT AS triples
FROM matrix_cells WHERE v IS NOT NULL GROUP BY matrix, i, j
