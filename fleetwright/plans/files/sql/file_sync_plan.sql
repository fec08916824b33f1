WITH compared AS {{file_comparisons}}
SELECT site, path, action AS state, size AS prod_size, target_size AS stage_size,
       if(action = 'same', 0, coalesce(size, 0)) AS bytes_to_send
FROM compared
WHERE source = 'prod' AND target = 'stage'
UNION ALL
SELECT site, path, 'extra', NULL, size, 0
FROM compared
WHERE source = 'stage' AND target = 'prod' AND action = 'new'
