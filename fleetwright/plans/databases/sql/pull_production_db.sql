WITH checked AS (
    SELECT i.site, u.url,
           CASE WHEN NOT regexp_full_match(i.site, '[A-Za-z0-9-]+') THEN 'invalid_name'
                WHEN i.site NOT IN (SELECT site FROM installs WHERE env = 'prod' AND reachable) THEN 'unreachable'
                WHEN i.site NOT IN (SELECT site FROM {{database_rows}} WHERE env = 'prod') THEN 'empty_export'
                WHEN u.url IS NULL THEN 'no_url'
                ELSE 'pulled' END AS status
    FROM installs i LEFT JOIN {{install_urls}} u ON u.site = i.site AND u.env = 'prod'
    WHERE i.env = 'local'
), pulled AS (
    SELECT site, url AS source_url,
           (SELECT count(*) FROM {{database_rows}} r WHERE r.site = c.site AND env = 'prod') AS rows_copied,
           (SELECT count(*) FROM {{text_cells}} t
            WHERE t.site = c.site AND env = 'prod' AND contains(cell, c.url)) AS url_cells,
           (SELECT coalesce(min(id), 1) FROM wp_users u
            WHERE u.site = c.site AND env = 'prod' AND user_role = 'administrator') AS admin_id
    FROM checked c
    WHERE status = 'pulled'
)
SELECT site, status, source_url, rows_copied, url_cells, admin_id FROM checked LEFT JOIN pulled USING (site)
