-- 15 PageRank rounds on the customer-to-part graph of first order lines.
WITH edges AS MATERIALIZED (
  SELECT o.o_custkey AS src, l.l_partkey AS dst FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
  WHERE l.l_linenumber = 1 AND o.o_custkey IS NOT NULL AND l.l_partkey IS NOT NULL),
verts AS MATERIALIZED (SELECT node, 1.0::DOUBLE AS rank FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges)),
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
SELECT node AS id, rank FROM r15 ORDER BY rank, id
