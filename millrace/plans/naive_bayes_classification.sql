-- Count-product Naive Bayes: n(c) times the product of n(c, p, x); unseen values score 0.
WITH ex AS (SELECT DISTINCT ON (example_id) example_id, features, label FROM examples),
tr AS (SELECT * FROM ex WHERE label IS NOT NULL),
cls AS (SELECT label, count(*)::HUGEINT AS nc FROM tr GROUP BY label),
cnt AS (SELECT label, pos, value, count(*)::HUGEINT AS n FROM (
          SELECT label, generate_subscripts(features, 1) AS pos, unnest(features) AS value FROM tr)
        WHERE value IS NOT NULL GROUP BY ALL),
q AS (SELECT example_id, features FROM ex WHERE label IS NULL),
qv AS (SELECT example_id, pos, value FROM (
         SELECT example_id, generate_subscripts(features, 1) AS pos, unnest(features) AS value FROM q)
       WHERE value IS NOT NULL),
need AS (SELECT q.example_id, (SELECT count(*) FROM qv WHERE qv.example_id = q.example_id) AS k FROM q),
sc AS (SELECT need.example_id, cls.label,
              CASE WHEN need.k = 0 THEN cls.nc
                   WHEN (SELECT count(*) FROM qv JOIN cnt ON cnt.pos = qv.pos AND cnt.value = qv.value AND cnt.label = cls.label
                         WHERE qv.example_id = need.example_id) < need.k THEN 0
                   ELSE cls.nc * (SELECT product(cnt.n)::HUGEINT FROM qv JOIN cnt ON cnt.pos = qv.pos AND cnt.value = qv.value
                                  AND cnt.label = cls.label WHERE qv.example_id = need.example_id) END AS score
       FROM need CROSS JOIN cls),
best AS (SELECT example_id, label FROM (
           SELECT *, row_number() OVER (PARTITION BY example_id ORDER BY score DESC, label) AS rn FROM sc WHERE score > 0)
         WHERE rn = 1)
SELECT q.example_id, best.label AS prediction FROM q LEFT JOIN best ON q.example_id = best.example_id
