-- Vertices with starting ranks, unlisted link targets at 0.
WITH lines AS (SELECT DISTINCT ON (node) node, coalesce(rank, 0.0)::DOUBLE AS rank, links FROM link_lines),
edges AS (SELECT src, dst FROM (SELECT node AS src, trim(unnest(string_split(links, ','))) AS dst FROM lines) WHERE dst <> '')
SELECT node, rank FROM lines
UNION ALL SELECT DISTINCT dst, 0.0::DOUBLE FROM edges WHERE dst NOT IN (SELECT node FROM lines)
