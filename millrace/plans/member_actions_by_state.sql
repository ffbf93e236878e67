-- Joined member activity per state and action.
SELECT m.state, l.action, count(*)::BIGINT AS n, count(DISTINCT m.name)::BIGINT AS members
FROM members m JOIN access_log l ON m.name = l.name
GROUP BY m.state, l.action
