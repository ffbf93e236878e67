-- Joined member/log rows per member state (exact; the job's estimate equals it).
SELECT m.state, count(*)::BIGINT AS n_est FROM members m JOIN access_log l ON m.name = l.name GROUP BY m.state
