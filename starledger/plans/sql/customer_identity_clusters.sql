-- with recursive: star_base
, nodes AS (
  SELECT customer_id, first_name, last_name, date_of_birth,
         regexp_replace(customer_id, '[\s\x0B\p{Z}]', '', 'g') AS compact_id
  FROM dim_customers WHERE customer_id IS NOT NULL
),
edges AS (
  SELECT a.customer_id AS a, b.customer_id AS b
  FROM nodes a JOIN nodes b
    ON (a.first_name = b.first_name AND a.last_name = b.last_name AND a.date_of_birth = b.date_of_birth)
    OR a.compact_id = b.compact_id
),
reach(node, other) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
),
labelled AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node),
sized AS (SELECT node, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled)
SELECT node AS customer_id, cluster_id, cluster_size FROM sized WHERE cluster_size >= 2
