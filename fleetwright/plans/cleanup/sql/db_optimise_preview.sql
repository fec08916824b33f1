WITH counted AS (
    SELECT *, coalesce(nullif(table_prefix, ''), 'wp_') AS prefix
    FROM {{cleanup_rule_counts}} JOIN installs USING (site, env)
    WHERE env = 'local'
), meta AS (
    SELECT * FROM wp_postmeta WHERE env = 'local'
), stats AS (
    SELECT * FROM table_stats WHERE env = 'local'
)
SELECT site, expired_transients, orphaned_postmeta, auto_drafts,
       (SELECT count(*) FROM meta WHERE site = c.site AND meta_key = '_edit_lock') AS edit_locks,
       failed_actions, seo_meta,
       (SELECT count(*) FROM meta WHERE site = c.site AND meta_key = '_jetpack_related_posts_cache') AS related_cache,
       coalesce((SELECT table_rows FROM stats
                 WHERE site = c.site AND table_name = c.prefix || 'gravitysmtp_events'), 0) AS mail_events,
       coalesce((SELECT table_rows FROM stats
                 WHERE site = c.site AND table_name = c.prefix || 'ewwwio_images'), 0) AS image_entries,
       100 * orphaned_postmeta + 50 * auto_drafts + 20 * expired_transients AS estimated_bytes
FROM counted c
