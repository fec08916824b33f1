WITH compared AS (
    SELECT * FROM {{file_comparisons}}
    WHERE starts_with(path, 'wp-content/uploads/') AND source IN ('local', 'stage') AND target IN ('local', 'stage')
), figures AS (
    SELECT site, 'pushed' AS status,
           count(*) FILTER (source = 'local' AND action = 'new') AS files_new,
           count(*) FILTER (source = 'local' AND action = 'changed') AS files_changed,
           count(*) FILTER (source = 'local' AND action = 'same') AS files_same,
           count(*) FILTER (source = 'stage' AND action = 'new') AS files_extra,
           coalesce(sum(size) FILTER (source = 'local' AND action <> 'same'), 0)::BIGINT AS bytes_sent
    FROM compared
    GROUP BY site
), checked AS (
    SELECT site,
           CASE WHEN site NOT IN (SELECT site FROM file_listings
                                  WHERE env = 'local' AND starts_with(path, 'wp-content/uploads/')) THEN 'no_uploads'
                WHEN site NOT IN (SELECT site FROM installs WHERE env = 'stage' AND reachable) THEN 'unreachable'
                ELSE 'pushed' END AS status
    FROM installs
    WHERE env = 'local'
)
SELECT * FROM checked LEFT JOIN figures USING (site, status)
