-- Names counted exactly twice in members plus distinct January log names.
SELECT name FROM (
  SELECT name FROM members
  UNION ALL
  SELECT DISTINCT name FROM access_log
  WHERE name IS NOT NULL AND ts >= TIMESTAMP '2026-01-01' AND ts < TIMESTAMP '2026-02-01'
) GROUP BY name HAVING count(*) = 2
