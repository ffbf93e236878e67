-- Distinct events per name in event-time order.
SELECT DISTINCT name, ts, log_id, action FROM access_log WHERE name IS NOT NULL
ORDER BY name, ts NULLS LAST, log_id
