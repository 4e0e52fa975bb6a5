-- The 20 most requested addresses over distinct host requests.
WITH r AS (SELECT DISTINCT request_id, target FROM inv_lookups WHERE kind = 'host'),
c AS (SELECT target, count(*) AS n_requests FROM r GROUP BY target)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, target) AS INTEGER) AS rank, target, n_requests,
       n_requests / (SELECT count(*) FROM r) AS share
FROM c ORDER BY n_requests DESC, target LIMIT 20
