-- Count of each word in each file times ln(files with words / files with the word).
WITH words AS (
  SELECT file_name, word, count(*)::BIGINT AS n
  FROM (SELECT file_name, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word
        FROM (SELECT DISTINCT file_name, line_no, line FROM text_lines))
  WHERE word <> ''
  GROUP BY file_name, word)
SELECT file_name, word, n,
       n * ln((SELECT count(DISTINCT file_name) FROM words)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight
FROM words
