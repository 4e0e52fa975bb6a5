-- Safe names (characters outside A-Za-z0-9- replaced by '_') and how many share each.
WITH n AS (SELECT id, name, regexp_replace(name, '[^A-Za-z0-9-]', '_', 'g') AS safe_name FROM inv_group)
SELECT id, name, safe_name, count(*) OVER (PARTITION BY safe_name) AS n_sharing FROM n
