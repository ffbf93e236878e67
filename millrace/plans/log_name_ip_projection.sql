-- name:ip per log row, nulls as empty strings.
SELECT coalesce(name, '') || ':' || coalesce(ip, '') AS value FROM access_log
