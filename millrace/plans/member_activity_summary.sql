-- Per log name: distinct rows, distinct non-empty addresses, first and last event.
SELECT name, count(DISTINCT log_id)::BIGINT AS rows,
       count(DISTINCT CASE WHEN ip <> '' THEN ip END)::BIGINT AS ips,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM access_log WHERE name IS NOT NULL GROUP BY name
