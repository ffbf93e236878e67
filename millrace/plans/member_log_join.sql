-- Members joined to log rows on the exact name, many-to-many.
SELECT m.name, m.age, m.state, l.log_id, l.action, l.ip, l.path, l.ts, l.received_at
FROM members m JOIN access_log l ON m.name = l.name
