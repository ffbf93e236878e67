-- Ranked word count: tokens split on space, tab, LF, CR and FF.
SELECT count(*)::BIGINT AS n, word
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
ORDER BY n DESC, word
