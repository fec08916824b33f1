-- The metadata rows with the verdict of each clean-up rule.
SELECT m.*, p.id IS NULL AS orphaned,
       meta_value IS NOT NULL
           AND coalesce(try_cast(regexp_extract(meta_value, '^[\s\v]*([+-]?\d+)', 1) AS DOUBLE), 0) < 1736294400
           AS stale,
       coalesce(meta_key LIKE '_transient_%' OR meta_key LIKE '_site_transient_%', false) AS transient,
       coalesce(meta_key LIKE '_seopress_%', false) AS seo,
       coalesce(meta_key IN ('_jetpack_related_posts_cache', '_last_editor_used_jetpack', '_wpas_done_all',
                             'show_full_article', '_show_full_article'), false) AS fixed_keys
FROM wp_postmeta m LEFT JOIN wp_posts p ON p.site = m.site AND p.env = m.env AND p.id = m.post_id
