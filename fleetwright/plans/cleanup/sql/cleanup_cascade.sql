WITH RECURSIVE drafts AS {{stale_auto_drafts}},
hanging AS (
    SELECT site, env, id, 0 AS depth, id AS draft_id FROM drafts
    UNION ALL
    SELECT p.site, p.env, p.id, depth + 1, draft_id
    FROM (SELECT * FROM wp_posts ANTI JOIN drafts USING (site, env, id)) p
    JOIN hanging h ON h.site = p.site AND h.env = p.env AND h.id = p.post_parent
)
SELECT *, (SELECT count(*) FROM wp_postmeta m WHERE m.site = h.site AND m.env = h.env AND post_id = h.id) AS meta_rows
FROM hanging h
