-- 5-NN vote on embeddings: ids divisible by ten query, other labelled rows train.
WITH valid AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS features, label FROM embeddings
               WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
v2 AS (SELECT *, sqrt(list_dot_product(features, features)) AS nrm FROM valid),
train AS (SELECT * FROM v2 WHERE vec_id % 10 <> 0 AND label IS NOT NULL AND nrm <> 0),
q AS (SELECT * FROM v2 WHERE vec_id % 10 = 0),
d AS (SELECT q.vec_id AS query_id, t.vec_id AS neighbour_id, t.label,
             1 - list_dot_product(q.features, t.features) / (q.nrm * t.nrm) AS distance
      FROM q CROSS JOIN train t WHERE q.nrm <> 0),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS position FROM d)
       WHERE position <= 5),
votes AS (SELECT query_id, label, count(*) AS c FROM nb GROUP BY query_id, label),
best AS (SELECT query_id, label FROM (
           SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY c DESC, label) AS rn FROM votes) WHERE rn = 1)
SELECT q.vec_id, best.label::INTEGER AS prediction FROM q LEFT JOIN best ON q.vec_id = best.query_id
