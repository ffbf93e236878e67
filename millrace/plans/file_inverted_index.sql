-- File inverted index: terms split on space, CR and LF; sorted distinct file names.
SELECT term, list_sort(list(DISTINCT file_name)) AS file_names
FROM (SELECT file_name, unnest(regexp_split_to_array(line, '[ \r\n]+')) AS term FROM text_lines)
WHERE term <> ''
GROUP BY term
