-- Customers joined to their events.
SELECT c.c_custkey, c.c_name, c.c_nationkey, e.event_id, e.ts, e.event_type, e.value
FROM customer c JOIN events e ON c.c_custkey = e.user_id
