SELECT site, table_name, if(table_type IS NULL, 'not_found', 'truncated') AS outcome,
       coalesce(table_rows, 0) AS rows_removed,
       coalesce(data_length, 0) + coalesce(index_length, 0) AS bytes_freed
FROM (
    SELECT site, env,
           coalesce(nullif(table_prefix, ''), 'wp_')
               || unnest(['seopress_content_analysis', 'seopress_significant_keywords', 'gravitysmtp_events',
                          'ewwwio_images', 'aiowps_events']) AS table_name
    FROM installs
    WHERE env = 'local'
)
LEFT JOIN (SELECT * FROM table_stats WHERE table_type = 'BASE TABLE') USING (site, env, table_name)
