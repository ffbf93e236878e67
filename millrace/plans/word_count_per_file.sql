-- Token counts per file over distinct (file_name, line_no) lines.
SELECT file_name, word, count(*)::BIGINT AS n
FROM (SELECT file_name, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word
      FROM (SELECT DISTINCT file_name, line_no, line FROM text_lines))
WHERE word <> ''
GROUP BY file_name, word
