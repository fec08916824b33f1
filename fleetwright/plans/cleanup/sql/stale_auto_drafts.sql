SELECT site, env, id, post_date,
       (epoch_us(TIMESTAMP '2025-01-15') - epoch_us(post_date)) // 86400000000 AS age_days,
       (SELECT count(*) FROM wp_postmeta m WHERE m.site = p.site AND m.env = p.env AND post_id = p.id) AS meta_rows
FROM wp_posts p
WHERE post_status = 'auto-draft' AND post_date < TIMESTAMP '2025-01-08'
