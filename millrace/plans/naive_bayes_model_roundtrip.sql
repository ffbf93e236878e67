-- The count model, as it reads back from its text form.
WITH ex AS (SELECT DISTINCT ON (example_id) example_id, features, label FROM examples WHERE label IS NOT NULL)
SELECT label, NULL::INTEGER AS pos, NULL::VARCHAR AS value, count(*)::BIGINT AS n FROM ex GROUP BY label
UNION ALL
SELECT label, pos, value, count(*)::BIGINT AS n FROM (
  SELECT label, (generate_subscripts(features, 1) - 1)::INTEGER AS pos, unnest(features) AS value FROM ex)
WHERE value IS NOT NULL GROUP BY label, pos, value
