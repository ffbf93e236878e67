-- Members joined to gateway log rows on the exact name, many-to-many.
SELECT m.name, m.age, m.state, g.log_id, g.action, g.ip FROM members m JOIN gateway_log g ON m.name = g.name
