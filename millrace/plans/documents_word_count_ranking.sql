-- Ranked word count over whole documents.
SELECT count(*)::BIGINT AS n, word
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
ORDER BY n DESC, word
