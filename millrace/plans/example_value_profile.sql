-- Examples per (position, value), and how many of them are labelled.
WITH ex AS (SELECT DISTINCT ON (example_id) example_id, features, label FROM examples)
SELECT pos, value, count(*)::BIGINT AS rows, count(label)::BIGINT AS labelled FROM (
  SELECT label, (generate_subscripts(features, 1) - 1)::INTEGER AS pos, unnest(features) AS value FROM ex)
GROUP BY pos, value
