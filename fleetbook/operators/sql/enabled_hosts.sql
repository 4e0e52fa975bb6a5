-- Hosts whose flag is exactly 1.
SELECT id, host, hostname, variables FROM inv_host WHERE enabled = 1
