SELECT site,
       coalesce(list(table_name ORDER BY table_name) FILTER (safety = 'SAFE'), []) AS dropped,
       count(*) FILTER (safety <> 'SAFE') AS tables_left,
       coalesce(sum(size_mb) FILTER (safety = 'SAFE'), 0)::DECIMAL(20, 2) AS freed_mb
FROM installs LEFT JOIN {{table_safety_listing}} USING (site, env)
WHERE env = 'local'
GROUP BY site
