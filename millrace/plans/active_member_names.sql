-- Member names also seen in the January 2026 log.
SELECT name FROM members
INTERSECT
SELECT name FROM access_log
WHERE name IS NOT NULL AND ts >= TIMESTAMP '2026-01-01' AND ts < TIMESTAMP '2026-02-01'
