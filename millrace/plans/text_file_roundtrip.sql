-- Distinct lines of every file, a trailing carriage return removed, a null line read back as empty.
SELECT file_name, regexp_replace(coalesce(line, ''), '\r$', '') AS line
FROM (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM text_lines)
