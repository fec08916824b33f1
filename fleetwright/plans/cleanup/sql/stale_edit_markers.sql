SELECT site, env, meta_key, count(*) AS all_rows,
       count(*) FILTER (stale) AS stale_rows,
       count(*) FILTER (meta_value IS NULL) AS null_rows,
       count(meta_value) FILTER (NOT stale) AS fresh_rows
FROM {{marked_postmeta}}
WHERE meta_key IN ('_edit_lock', '_edit_last')
GROUP BY ALL
