-- Required values missing and names over 255 characters.
SELECT DISTINCT * FROM (
  SELECT 'inv_group' AS table_name, id, 'null:id' AS rule FROM inv_group WHERE id IS NULL
  UNION ALL SELECT 'inv_group', id, 'null:name' FROM inv_group WHERE name IS NULL
  UNION ALL SELECT 'inv_group', id, 'null:enabled' FROM inv_group WHERE enabled IS NULL
  UNION ALL SELECT 'inv_group', id, 'too_long:name' FROM inv_group WHERE length(name) > 255
  UNION ALL SELECT 'inv_host', id, 'null:id' FROM inv_host WHERE id IS NULL
  UNION ALL SELECT 'inv_host', id, 'null:host' FROM inv_host WHERE host IS NULL
  UNION ALL SELECT 'inv_host', id, 'null:hostname' FROM inv_host WHERE hostname IS NULL
  UNION ALL SELECT 'inv_host', id, 'null:enabled' FROM inv_host WHERE enabled IS NULL
  UNION ALL SELECT 'inv_host', id, 'too_long:host' FROM inv_host WHERE length(host) > 255
  UNION ALL SELECT 'inv_host', id, 'too_long:hostname' FROM inv_host WHERE length(hostname) > 255
  UNION ALL SELECT 'inv_hostgroups', id, 'null:id' FROM inv_hostgroups WHERE id IS NULL
  UNION ALL SELECT 'inv_hostgroups', id, 'null:host_id' FROM inv_hostgroups WHERE host_id IS NULL
  UNION ALL SELECT 'inv_hostgroups', id, 'null:group_id' FROM inv_hostgroups WHERE group_id IS NULL
  UNION ALL SELECT 'inv_childgroups', id, 'null:id' FROM inv_childgroups WHERE id IS NULL
  UNION ALL SELECT 'inv_childgroups', id, 'null:child_id' FROM inv_childgroups WHERE child_id IS NULL
  UNION ALL SELECT 'inv_childgroups', id, 'null:parent_id' FROM inv_childgroups WHERE parent_id IS NULL
)
