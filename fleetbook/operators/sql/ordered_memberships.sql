-- Memberships numbered in listing order: hostname, group name (upper-case form, then
-- code points, nulls first), then ids.
WITH m AS (
  SELECT DISTINCT g.id AS group_id, g.name AS group_name, h.id AS host_id, h.host, h.hostname,
         h.variables AS host_vars
  FROM inv_hostgroups l
  JOIN inv_host h ON h.id = l.host_id AND h.enabled = 1
  JOIN inv_group g ON g.id = l.group_id AND g.enabled = 1
)
SELECT row_number() OVER (ORDER BY upper(hostname) NULLS FIRST, hostname NULLS FIRST,
                                   upper(group_name), group_name, host_id, group_id) AS pos,
       group_id, host_id, group_name, host, hostname
FROM m
