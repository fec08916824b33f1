-- The size, posts, metadata rows and active plugins of each install.
SELECT site, env, reachable,
       (SELECT coalesce(sum(data_length), 0) + coalesce(sum(index_length), 0)
        FROM table_stats t WHERE t.site = i.site AND t.env = i.env)::BIGINT AS db_bytes,
       (SELECT count(*) FROM wp_posts p
        WHERE p.site = i.site AND p.env = i.env
          AND post_type = 'post' AND post_status NOT IN ('trash', 'auto-draft')) AS posts,
       (SELECT count(*) FROM wp_postmeta m WHERE m.site = i.site AND m.env = i.env) AS postmeta_rows,
       (SELECT count(DISTINCT e.name) FROM unnest(i.extensions) AS u(e)
        WHERE e.kind = 'plugin' AND e.status = 'active') AS active_plugins
FROM installs i
