-- A session starts with a name's first event and after every gap of more than 30 minutes.
WITH events AS (SELECT DISTINCT log_id, name, ts FROM access_log WHERE name IS NOT NULL AND ts IS NOT NULL),
gaps AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS new FROM events WINDOW w AS (PARTITION BY name ORDER BY ts, log_id)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY name ORDER BY ts, log_id)::BIGINT AS session_no FROM gaps)
SELECT name, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS events
FROM numbered GROUP BY name, session_no
