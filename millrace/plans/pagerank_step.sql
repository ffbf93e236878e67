-- One PageRank round from the starting ranks.
WITH lines AS (SELECT DISTINCT ON (node) node, coalesce(rank, 0.0)::DOUBLE AS rank, links FROM link_lines),
edges AS MATERIALIZED (
  SELECT src, dst FROM (SELECT node AS src, trim(unnest(string_split(links, ','))) AS dst FROM lines) WHERE dst <> ''),
verts AS MATERIALIZED (
  SELECT node, rank FROM lines
  UNION ALL SELECT DISTINCT dst, 0.0::DOUBLE FROM edges WHERE dst NOT IN (SELECT node FROM lines)),
outd AS MATERIALIZED (SELECT src, count(*) AS out FROM edges GROUP BY src),
w AS MATERIALIZED (SELECT e.src, e.dst, o.out FROM edges e JOIN outd o ON e.src = o.src),
base AS MATERIALIZED (SELECT v.node, 0.15::DOUBLE / greatest(coalesce(o.out, 0), 1) AS teleport FROM verts v LEFT JOIN outd o ON v.node = o.src),
r0 AS MATERIALIZED (SELECT node, rank FROM verts),
r1 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r0 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst)
SELECT node, rank FROM r1
