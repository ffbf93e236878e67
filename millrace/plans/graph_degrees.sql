-- Out- and in-degree per vertex, and whether it has its own line.
WITH lines AS (SELECT DISTINCT ON (node) node, links FROM link_lines),
edges AS (SELECT src, dst FROM (SELECT node AS src, trim(unnest(string_split(links, ','))) AS dst FROM lines) WHERE dst <> ''),
verts AS (SELECT node FROM lines UNION SELECT dst FROM edges)
SELECT v.node,
       (SELECT count(*) FROM edges e WHERE e.src = v.node)::BIGINT AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.dst = v.node)::BIGINT AS in_degree,
       v.node IN (SELECT node FROM lines) AS listed
FROM verts v
