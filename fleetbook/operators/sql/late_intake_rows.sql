-- Changes that arrived after a newer change to the same address had arrived.
WITH r AS (SELECT DISTINCT change_id, host, changed_at, received_at FROM inv_host_intake WHERE host IS NOT NULL)
SELECT a.change_id, any_value(a.host) AS host, min(b.change_id) AS superseded_by,
       CAST(floor(epoch_us(any_value(a.received_at)) / 1e6 - epoch_us(any_value(a.changed_at)) / 1e6) AS BIGINT) AS delay_s
FROM r a JOIN r b ON a.host = b.host AND b.changed_at > a.changed_at AND b.received_at < a.received_at
GROUP BY a.change_id
