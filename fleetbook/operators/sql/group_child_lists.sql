-- Surviving child names per parent in name order.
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
)
SELECT parent_id, any_value(parent) AS parent,
       list(child ORDER BY upper(child), child, child_id) AS children
FROM s GROUP BY parent_id
