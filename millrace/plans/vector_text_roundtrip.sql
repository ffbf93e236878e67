-- Labelled vectors without null elements, as they read back from comma-separated text.
SELECT DISTINCT ON (vec_id) vec_id, features, label FROM vectors
WHERE features IS NOT NULL AND list_count(features) = len(features) AND label IS NOT NULL
