-- Member names without a January 2026 log row.
SELECT name FROM members
EXCEPT
SELECT name FROM access_log
WHERE name IS NOT NULL AND ts >= TIMESTAMP '2026-01-01' AND ts < TIMESTAMP '2026-02-01'
