SELECT site, env,
       (SELECT count(*) FROM {{expired_transients}} t WHERE t.site = i.site AND t.env = i.env) AS expired_transients,
       count(*) FILTER (orphaned) AS orphaned_postmeta,
       (SELECT count(*) FROM {{stale_auto_drafts}} d WHERE d.site = i.site AND d.env = i.env) AS auto_drafts,
       count(*) FILTER (stale AND meta_key = '_edit_lock') AS stale_edit_locks,
       count(*) FILTER (stale AND meta_key = '_edit_last') AS stale_edit_last,
       count(*) FILTER (transient) AS transient_meta,
       count(*) FILTER (seo) AS seo_meta,
       count(*) FILTER (fixed_keys) AS leftover_keys,
       (SELECT count(*) FROM wp_actions a
        WHERE a.site = i.site AND a.env = i.env AND status = 'failed') AS failed_actions
FROM installs i LEFT JOIN {{marked_postmeta}} USING (site, env)
GROUP BY site, env
