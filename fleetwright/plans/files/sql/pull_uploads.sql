WITH offered AS (
    SELECT site, path, action, size, mtime
    FROM {{file_comparisons}}
    WHERE source = 'prod' AND target = 'local' AND connected AND NOT regexp_matches(path, '\.(pdf|docx|zip)$')
), merged AS (
    SELECT * FROM offered
    UNION
    SELECT site, path, 'kept', size, mtime
    FROM file_listings SEMI JOIN installs USING (site, env) ANTI JOIN offered USING (site, path)
    WHERE env = 'local' AND site IN (SELECT site FROM installs WHERE env = 'prod' AND reachable)
)
SELECT * FROM merged WHERE starts_with(path, 'wp-content/uploads/')
