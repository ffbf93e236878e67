-- Inverted index by the base names of the files.
SELECT term, list_sort(list(DISTINCT name)) AS file_names
FROM (SELECT regexp_extract(file_name, '[^/]*$') AS name, unnest(regexp_split_to_array(line, '[ \r\n]+')) AS term FROM text_lines)
WHERE term <> ''
GROUP BY term
