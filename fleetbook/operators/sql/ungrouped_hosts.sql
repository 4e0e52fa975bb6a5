-- Enabled hosts missing from the listing and why.
WITH m AS (
  SELECT DISTINCT g.id AS group_id, g.name AS group_name, h.id AS host_id, h.host, h.hostname,
         h.variables AS host_vars
  FROM inv_hostgroups l
  JOIN inv_host h ON h.id = l.host_id AND h.enabled = 1
  JOIN inv_group g ON g.id = l.group_id AND g.enabled = 1
)
SELECT h.id AS host_id, h.host,
       CASE WHEN coalesce(l.n_links, 0) = 0 THEN 'no_links' ELSE 'no_enabled_group' END AS reason,
       coalesce(l.n_links, 0) AS n_links
FROM inv_host h
LEFT JOIN (SELECT host_id, count(DISTINCT group_id) AS n_links FROM inv_hostgroups GROUP BY host_id) l
  ON l.host_id = h.id
WHERE h.enabled = 1 AND h.id NOT IN (SELECT host_id FROM m)
