WITH measured AS (
    SELECT *, (((db_bytes::HUGEINT * 100 + 524288) // 1048576)::BIGINT * 0.01)::DECIMAL(20, 2) AS mb
    FROM {{install_measures}}
)
SELECT l.site,
       coalesce(u.url, 'https://' || l.site || '.localhost') AS local_url,
       'https://' || l.site || '.staging.example' AS target_url,
       l.mb AS local_mb, l.posts AS local_posts, l.active_plugins,
       s.site IS NOT NULL AS connected, s.mb AS stage_mb, s.posts AS stage_posts,
       floor(l.mb)::BIGINT // 5 AS transfer_seconds
FROM measured l
LEFT JOIN measured s ON s.site = l.site AND s.env = 'stage' AND s.reachable
LEFT JOIN {{install_urls}} u ON u.site = l.site AND u.env = 'local'
WHERE l.env = 'local'
