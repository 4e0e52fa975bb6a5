-- Enabled groups under two or more enabled parents, self-loops aside.
WITH e AS (
  SELECT DISTINCT x.parent_id, x.child_id, p.name AS parent, c.name AS child
  FROM inv_childgroups x
  JOIN inv_group p ON p.id = x.parent_id AND p.enabled = 1
  JOIN inv_group c ON c.id = x.child_id AND c.enabled = 1
)
SELECT child_id AS group_id, count(*) AS n_parents, list(parent_id ORDER BY parent_id) AS parents
FROM e WHERE parent_id <> child_id GROUP BY child_id HAVING count(*) >= 2
