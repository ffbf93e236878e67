-- Distinct files per index term, most common first.
SELECT term, count(DISTINCT file_name)::BIGINT AS files
FROM (SELECT file_name, unnest(regexp_split_to_array(line, '[ \r\n]+')) AS term FROM text_lines)
WHERE term <> ''
GROUP BY term
ORDER BY files DESC, term
