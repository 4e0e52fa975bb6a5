-- Distinct nesting edges whose two ends are enabled groups.
WITH e AS (
  SELECT DISTINCT x.parent_id, x.child_id, p.name AS parent, c.name AS child
  FROM inv_childgroups x
  JOIN inv_group p ON p.id = x.parent_id AND p.enabled = 1
  JOIN inv_group c ON c.id = x.child_id AND c.enabled = 1
)
SELECT * FROM e
