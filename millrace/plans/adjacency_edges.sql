-- Edge list of the adjacency lines.
WITH lines AS (SELECT DISTINCT ON (node) node, links FROM link_lines)
SELECT src, dst FROM (SELECT node AS src, trim(unnest(string_split(links, ','))) AS dst FROM lines) WHERE dst <> ''
