-- Log names held by no member, with their distinct log rows.
SELECT name, count(DISTINCT log_id)::BIGINT AS rows
FROM access_log
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM members)
GROUP BY name
