WITH expired AS {{expired_transients}},
removed AS (
    SELECT site, env, 'wp_actions' AS table_name FROM wp_actions WHERE status = 'failed'
    UNION ALL
    SELECT site, env, 'wp_posts' FROM {{stale_auto_drafts}}
    UNION ALL
    SELECT site, env, 'wp_options' FROM wp_options SEMI JOIN (
        SELECT site, env, unnest([option_name, '_transient_' || transient_key]) AS option_name FROM expired
    ) USING (site, env, option_name)
    UNION ALL
    SELECT site, env, 'wp_postmeta' FROM {{marked_postmeta}}
    WHERE orphaned OR stale AND meta_key IN ('_edit_lock', '_edit_last') OR transient OR seo OR fixed_keys
)
SELECT site, table_name, row_count AS rows_before, row_count - coalesce(rows_saved, 0) AS rows_after, rows_saved
FROM {{table_row_counts}}
LEFT JOIN (SELECT site, env, table_name, count(*) AS rows_saved FROM removed GROUP BY ALL) USING (site, env, table_name)
WHERE env = 'local' AND table_name <> 'wp_users'
