WITH candidates AS (
    SELECT * FROM installs WHERE env = 'local' AND site NOT IN (SELECT site FROM installs WHERE env = 'prod')
), copied AS (
    SELECT DISTINCT site, path, size FROM file_listings
    WHERE env = 'local' AND starts_with(path, 'wp-content/')
      AND NOT list_has_any(string_split(path, '/'), ['.git', 'node_modules', '.DS_Store'])
)
SELECT site, 'deployed' AS status, 'https://' || live_domain AS live_url,
       (SELECT count(*) FROM {{database_rows}} r WHERE r.site = i.site AND r.env = 'local') AS rows_copied,
       (SELECT count(*) FROM {{text_cells}} t
        WHERE t.site = i.site AND t.env = 'local'
          AND contains(cell, 'https://' || t.site || '.localhost')) AS url_cells,
       (SELECT count(*) FROM copied c WHERE c.site = i.site) AS files_copied,
       (SELECT coalesce(sum(size), 0) FROM copied c WHERE c.site = i.site)::BIGINT AS bytes_copied,
       (SELECT coalesce(list_sort(list(DISTINCT e.name)), []) FROM unnest(i.extensions) AS u(e)
        WHERE e.kind = 'plugin' AND e.name IN ('acf-theme-code-pro', 'query-monitor', 'wp-seopress')) AS plugins_removed
FROM candidates i
WHERE live_domain <> ''
UNION ALL BY NAME
SELECT site, 'no_domain' AS status FROM candidates WHERE coalesce(live_domain, '') = ''
