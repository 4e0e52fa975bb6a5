-- Groups absent from the listing and why.
WITH m AS (
  SELECT DISTINCT g.id AS group_id, g.name AS group_name, h.id AS host_id, h.host, h.hostname,
         h.variables AS host_vars
  FROM inv_hostgroups l
  JOIN inv_host h ON h.id = l.host_id AND h.enabled = 1
  JOIN inv_group g ON g.id = l.group_id AND g.enabled = 1
),
e AS (
  SELECT DISTINCT x.parent_id, x.child_id, p.name AS parent, c.name AS child
  FROM inv_childgroups x
  JOIN inv_group p ON p.id = x.parent_id AND p.enabled = 1
  JOIN inv_group c ON c.id = x.child_id AND c.enabled = 1
),
s AS (
  SELECT * FROM e WHERE EXISTS (SELECT 1 FROM m WHERE m.group_id = e.child_id)
),
emitted AS (
  SELECT g.id AS group_id, g.name AS group_name,
         EXISTS (SELECT 1 FROM m WHERE m.group_id = g.id) AS has_hosts,
         EXISTS (SELECT 1 FROM s WHERE s.parent_id = g.id) AS has_children
  FROM inv_group g
  WHERE g.enabled = 1
    AND (EXISTS (SELECT 1 FROM m WHERE m.group_id = g.id) OR EXISTS (SELECT 1 FROM s WHERE s.parent_id = g.id))
)
SELECT id AS group_id, name AS group_name,
       CASE WHEN enabled = 1 THEN 'empty' ELSE 'disabled' END AS reason
FROM inv_group WHERE id NOT IN (SELECT group_id FROM emitted)
