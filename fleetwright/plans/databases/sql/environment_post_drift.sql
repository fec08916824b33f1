WITH prod AS (
    SELECT site, id, post_status, post_modified,
           coalesce(replace(post_title, url, 'https://' || site || '.localhost'), post_title) AS post_title,
           coalesce(replace(post_content, url, 'https://' || site || '.localhost'), post_content) AS post_content
    FROM wp_posts LEFT JOIN {{install_urls}} USING (site, env)
    WHERE env = 'prod'
), compared AS (
    SELECT site, id,
           CASE WHEN l.post_status IS NULL THEN 'prod_only'
                WHEN p.post_status IS NULL THEN 'local_only'
                ELSE 'different' END AS state,
           if(p.post_status <> l.post_status, ['post_status'], [])
               || if(p.post_title <> l.post_title, ['post_title'], [])
               || if(p.post_content <> l.post_content, ['post_content'], []) AS changed_columns,
           coalesce(l.post_modified > p.post_modified, false) AS local_newer
    FROM prod p FULL JOIN (SELECT * FROM wp_posts WHERE env = 'local') l USING (site, id)
)
SELECT * FROM compared
WHERE (state <> 'different' OR len(changed_columns) > 0)
  AND site IN (SELECT site FROM installs WHERE env = 'prod' INTERSECT SELECT site FROM installs WHERE env = 'local')
