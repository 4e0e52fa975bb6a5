-- Listed hosts with the number of enabled groups each is in.
WITH m AS (
  SELECT DISTINCT g.id AS group_id, g.name AS group_name, h.id AS host_id, h.host, h.hostname,
         h.variables AS host_vars
  FROM inv_hostgroups l
  JOIN inv_host h ON h.id = l.host_id AND h.enabled = 1
  JOIN inv_group g ON g.id = l.group_id AND g.enabled = 1
)
SELECT h.id, h.host, h.hostname, h.variables, c.n_groups
FROM inv_host h JOIN (SELECT host_id, count(*) AS n_groups FROM m GROUP BY host_id) c ON c.host_id = h.id
