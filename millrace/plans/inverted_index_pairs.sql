-- Distinct (term, file) pairs of the file inverted index.
SELECT DISTINCT term, file_name
FROM (SELECT file_name, unnest(regexp_split_to_array(line, '[ \r\n]+')) AS term FROM text_lines)
WHERE term <> ''
