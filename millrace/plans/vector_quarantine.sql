-- Distinct vectors that cannot take part in distance computations, with the first failing reason.
SELECT vec_id, reason FROM (
  SELECT DISTINCT vec_id,
    CASE WHEN features IS NULL THEN 'null_features'
         WHEN len(features) <> 16 THEN 'wrong_length'
         WHEN list_count(features) <> len(features) THEN 'null_element'
         WHEN list_bool_and(list_transform(features, lambda x: x = 0.0)) THEN 'zero_vector'
    END AS reason
  FROM vectors)
WHERE reason IS NOT NULL
