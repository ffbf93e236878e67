-- Names stored once among members and absent from the January log.
SELECT name FROM members GROUP BY name
HAVING count(*) = 1 AND name NOT IN (
  SELECT name FROM access_log
  WHERE name IS NOT NULL AND ts >= TIMESTAMP '2026-01-01' AND ts < TIMESTAMP '2026-02-01')
