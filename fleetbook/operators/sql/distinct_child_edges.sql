-- One row per (child, parent) pair with copies and smallest id.
SELECT child_id, parent_id, count(*) AS n_rows, min(id) AS min_id
FROM inv_childgroups GROUP BY child_id, parent_id
