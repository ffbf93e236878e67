-- Majority label of the 5 nearest labelled vectors; ties to the smallest label; null without neighbours.
WITH raw AS (SELECT DISTINCT ON (vec_id) vec_id, features, label FROM vectors
             WHERE features IS NOT NULL AND len(features) = 16 AND list_count(features) = 16),
-- coalesce is a no-op on the valid rows; it only keeps the engine from seeing nulls early
pts AS (SELECT vec_id, list_transform(features, lambda x: coalesce(x, 0.0)) AS features, label FROM raw),
valid AS (SELECT vec_id, features, label,
                 CASE WHEN len(features) = 16 AND list_count(features) = 16 THEN sqrt(list_dot_product(features, features)) END AS nrm FROM pts
          WHERE features IS NOT NULL AND len(features) = 16 AND list_count(features) = 16),
train AS (SELECT * FROM valid WHERE label IS NOT NULL AND nrm <> 0),
q AS (SELECT * FROM valid WHERE label IS NULL),
d AS (SELECT q.vec_id AS query_id, t.vec_id AS neighbour_id, t.label,
             1 - list_dot_product(q.features, t.features) / (q.nrm * t.nrm) AS distance
      FROM q CROSS JOIN train t WHERE q.nrm <> 0),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS position FROM d)
       WHERE position <= 5),
votes AS (SELECT query_id, label, count(*) AS c FROM nb GROUP BY query_id, label),
best AS (SELECT query_id, label FROM (
           SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY c DESC, label) AS rn FROM votes) WHERE rn = 1)
SELECT q.vec_id, best.label::INTEGER AS prediction FROM q LEFT JOIN best ON q.vec_id = best.query_id
