WITH sized AS (
    SELECT t.*, data_length + index_length AS bytes, coalesce(nullif(table_prefix, ''), 'wp_') AS prefix,
           CASE WHEN starts_with(table_name, prefix) THEN substr(table_name, length(prefix) + 1) END AS own_name
    FROM table_stats t LEFT JOIN installs USING (site, env)
    WHERE table_type = 'BASE TABLE'
)
SELECT site, env, table_name,
       (row_number() OVER (PARTITION BY site, env ORDER BY bytes DESC NULLS LAST, table_name))::INT AS table_no,
       if(length(table_name) > 35, left(table_name, 32) || '...', table_name) AS display_name,
       (((coalesce(bytes, 0)::HUGEINT * 100 + 524288) // 1048576)::BIGINT * 0.01)::DECIMAL(20, 2) AS size_mb,
       format('{:,}', coalesce(table_rows, 0)) AS rows_text,
       coalesce(nullif(engine, ''), 'Unknown') AS engine,
       CASE WHEN own_name IN ('posts', 'postmeta', 'comments', 'commentmeta', 'users', 'usermeta', 'options',
                              'terms', 'term_taxonomy', 'term_relationships', 'links') THEN 'DANGER'
            WHEN regexp_full_match(own_name, 'actionscheduler_(actions|logs|groups|claims)') THEN 'CAUTION'
            WHEN regexp_matches(table_name, 'log|cache|backup|trash|transient|stats|analytics|sessions|temporary')
                THEN 'SAFE'
            ELSE 'CAUTION' END AS safety
FROM sized
