WITH attached AS (
    SELECT m.site, m.env, meta_id, post_id, 'wp-content/uploads/' || meta_value AS path
    FROM wp_postmeta m JOIN wp_posts p ON p.site = m.site AND p.env = m.env AND p.id = m.post_id
    WHERE meta_key = '_wp_attached_file' AND meta_value <> '' AND post_type = 'attachment'
)
SELECT a.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM file_listings f
                             WHERE f.site = a.site AND f.env = 'prod' AND f.path = a.path) THEN 'lost'
            WHEN regexp_matches(a.path, '\.(pdf|docx|zip)$') THEN 'excluded'
            ELSE 'pull' END AS remedy
FROM attached a ANTI JOIN file_listings USING (site, env, path)
