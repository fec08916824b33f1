SELECT site, table_name, site || '-2025-01-15' AS export_name,
       CASE WHEN reachable IS NOT TRUE THEN 'unreachable'
            WHEN sum(row_count) OVER (PARTITION BY site) = 0 THEN 'empty'
            ELSE 'exported' END AS status,
       CASE WHEN reachable THEN row_count ELSE 0 END AS rows_written
FROM {{table_row_counts}} JOIN installs USING (site, env)
WHERE env = 'prod'
