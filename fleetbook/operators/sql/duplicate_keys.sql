-- Rows breaking primary and unique keys; names compare trailing-blank and case insensitively.
WITH keyed AS (
  SELECT 'inv_group' AS table_name, 'group_name' AS rule, id, upper(rtrim(name, ' ')) AS key_value FROM inv_group
  UNION ALL SELECT 'inv_host', 'host', id, upper(rtrim(host, ' ')) FROM inv_host
  UNION ALL SELECT 'inv_host', 'hostname', id, upper(rtrim(hostname, ' ')) FROM inv_host
  UNION ALL SELECT 'inv_hostgroups', 'membership', id, CAST(host_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR) FROM inv_hostgroups
  UNION ALL SELECT 'inv_childgroups', 'nesting', id, CAST(child_id AS VARCHAR) || ',' || CAST(parent_id AS VARCHAR) FROM inv_childgroups
),
clash AS (
  SELECT table_name, rule, key_value FROM keyed WHERE key_value IS NOT NULL
  GROUP BY table_name, rule, key_value HAVING min(id) <> max(id)
),
prim AS (
  SELECT 'inv_group' AS table_name, id FROM inv_group
  UNION ALL SELECT 'inv_host', id FROM inv_host
  UNION ALL SELECT 'inv_hostgroups', id FROM inv_hostgroups
  UNION ALL SELECT 'inv_childgroups', id FROM inv_childgroups
)
SELECT DISTINCT k.table_name, k.rule, k.id, k.key_value
FROM keyed k JOIN clash c USING (table_name, rule, key_value) WHERE k.id IS NOT NULL
UNION ALL
SELECT table_name, 'primary', id, CAST(id AS VARCHAR) FROM prim WHERE id IS NOT NULL
GROUP BY table_name, id HAVING count(*) > 1
