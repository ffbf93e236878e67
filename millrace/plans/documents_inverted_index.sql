-- Document inverted index posting sorted distinct doc ids.
SELECT term, list_sort(list(DISTINCT doc_id)) AS doc_ids
FROM (SELECT doc_id, unnest(regexp_split_to_array(text, '[ \r\n]+')) AS term FROM documents)
WHERE term <> ''
GROUP BY term
