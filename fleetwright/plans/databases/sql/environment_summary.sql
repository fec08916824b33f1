SELECT env, count(*) AS installs,
       (((sum(db_bytes) * 100 + 524288) // 1048576)::BIGINT * 0.01)::DECIMAL(20, 2) AS db_mb,
       sum(posts)::BIGINT AS posts, sum(active_plugins)::BIGINT AS active_plugins
FROM {{install_measures}}
GROUP BY env
