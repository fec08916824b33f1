SELECT site, env,
       (SELECT count(DISTINCT (e.kind, e.name)) FROM unnest(i.extensions) AS u(e)
        WHERE e.update_state = 'available' AND e.kind IS NOT NULL AND e.name IS NOT NULL) AS pending_updates,
       postmeta_rows AS meta_rows, orphaned_postmeta / nullif(postmeta_rows, 0) AS orphan_share,
       failed_actions, db_bytes,
       (SELECT coalesce(sum(size), 0) FROM (SELECT DISTINCT * FROM file_listings) f
        WHERE f.site = i.site AND f.env = i.env AND starts_with(path, 'wp-content/uploads/'))::BIGINT AS upload_bytes,
       options IS NOT NULL AS source_present,
       env = 'stage' AND options IS NOT NULL AND blog_public IS DISTINCT FROM '0' AS staging_public
FROM installs i
JOIN {{install_measures}} USING (site, env)
JOIN {{cleanup_rule_counts}} USING (site, env)
LEFT JOIN (
    SELECT site, env, count(*) AS options, max(option_value) FILTER (option_name = 'blog_public') AS blog_public
    FROM wp_options
    GROUP BY ALL
) USING (site, env)
