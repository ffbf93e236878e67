-- Ranks after every one of 15 rounds.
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
  ON b.node = s.dst),
r2 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r1 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r3 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r2 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r4 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r3 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r5 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r4 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r6 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r5 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r7 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r6 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r8 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r7 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r9 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r8 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r10 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r9 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r11 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r10 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r12 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r11 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r13 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r12 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r14 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r13 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst),
r15 AS MATERIALIZED (
  SELECT b.node, 0.85::DOUBLE * coalesce(s.inflow, 0.0) + b.teleport AS rank
  FROM base b LEFT JOIN (SELECT w.dst, sum(p.rank / w.out) AS inflow FROM w JOIN r14 p ON w.src = p.node GROUP BY w.dst) s
  ON b.node = s.dst)
SELECT 1::INTEGER AS round, node, rank FROM r1
UNION ALL SELECT 2::INTEGER AS round, node, rank FROM r2
UNION ALL SELECT 3::INTEGER AS round, node, rank FROM r3
UNION ALL SELECT 4::INTEGER AS round, node, rank FROM r4
UNION ALL SELECT 5::INTEGER AS round, node, rank FROM r5
UNION ALL SELECT 6::INTEGER AS round, node, rank FROM r6
UNION ALL SELECT 7::INTEGER AS round, node, rank FROM r7
UNION ALL SELECT 8::INTEGER AS round, node, rank FROM r8
UNION ALL SELECT 9::INTEGER AS round, node, rank FROM r9
UNION ALL SELECT 10::INTEGER AS round, node, rank FROM r10
UNION ALL SELECT 11::INTEGER AS round, node, rank FROM r11
UNION ALL SELECT 12::INTEGER AS round, node, rank FROM r12
UNION ALL SELECT 13::INTEGER AS round, node, rank FROM r13
UNION ALL SELECT 14::INTEGER AS round, node, rank FROM r14
UNION ALL SELECT 15::INTEGER AS round, node, rank FROM r15
