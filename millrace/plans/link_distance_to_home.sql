-- Least number of links from every node to hub_home.
WITH RECURSIVE lines AS (SELECT DISTINCT ON (node) node, links FROM link_lines),
edges AS (SELECT DISTINCT src, dst FROM (SELECT node AS src, trim(unnest(string_split(links, ','))) AS dst FROM lines) WHERE dst <> ''),
nodes AS (SELECT node FROM lines UNION SELECT dst FROM edges),
steps(node, clicks) AS (
  SELECT node, 0 FROM nodes WHERE node = 'hub_home'
  UNION
  SELECT e.src, s.clicks + 1 FROM steps s JOIN edges e ON e.dst = s.node WHERE s.clicks < 60)
SELECT n.node, min(s.clicks)::INT AS clicks FROM nodes n LEFT JOIN steps s USING (node) GROUP BY n.node
