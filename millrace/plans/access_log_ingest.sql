-- Usable distinct log rows (name and ts present).
SELECT DISTINCT log_id, name, action, ip, path, ts, received_at
FROM access_log WHERE name IS NOT NULL AND ts IS NOT NULL
