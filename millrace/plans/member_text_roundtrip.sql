-- Members as they read back from headerless tab-separated text: empty strings become null.
SELECT name, age, nullif(state, '') AS state FROM members
