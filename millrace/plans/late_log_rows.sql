-- Distinct log rows received at least an hour after their event time.
SELECT DISTINCT log_id, name, ts, received_at,
       ((epoch_us(received_at) - epoch_us(ts)) // 1000000)::BIGINT AS delay_seconds
FROM access_log
WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) >= 3600000000
