-- Membership and nesting rows pointing at missing hosts or groups.
SELECT DISTINCT 'inv_hostgroups' AS table_name, id, 'host_id' AS "column", host_id AS missing_id
FROM inv_hostgroups WHERE host_id NOT IN (SELECT id FROM inv_host)
UNION
SELECT DISTINCT 'inv_hostgroups', id, 'group_id', group_id
FROM inv_hostgroups WHERE group_id NOT IN (SELECT id FROM inv_group)
UNION
SELECT DISTINCT 'inv_childgroups', id, 'child_id', child_id
FROM inv_childgroups WHERE child_id NOT IN (SELECT id FROM inv_group)
UNION
SELECT DISTINCT 'inv_childgroups', id, 'parent_id', parent_id
FROM inv_childgroups WHERE parent_id NOT IN (SELECT id FROM inv_group)
