-- Groups whose flag is exactly 1.
SELECT id, name, variables FROM inv_group WHERE enabled = 1
