SELECT site, env, table_name,
       (SELECT count(*) FROM {{database_rows}} r
        WHERE r.site = t.site AND r.env = t.env AND r.table_name = t.table_name) AS row_count
FROM (
    SELECT site, env, unnest(['wp_posts', 'wp_postmeta', 'wp_options', 'wp_users', 'wp_actions']) AS table_name
    FROM installs
) t
