SELECT l.site,
       nullif(try_cast(l.aliases AS JSON) ->> '/@prod/ssh', '') AS ssh,
       nullif(try_cast(l.aliases AS JSON) ->> '/@prod/path', '') AS remote_path,
       CASE WHEN l.aliases IS NULL THEN 'no_file'
            WHEN json_type(try_cast(l.aliases AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN ssh IS NULL THEN 'no_ssh'
            WHEN remote_path IS NULL THEN 'no_path'
            WHEN p.reachable IS NOT TRUE THEN 'unreachable'
            ELSE 'ready' END AS status,
       CASE WHEN status = 'ready'
            THEN [n FOR n IN ['wp-system-report', 'mcp-adapter'] IF NOT list_contains(p.plugins, n)] END AS to_install,
       CASE WHEN status = 'ready' THEN coalesce(len(p.subsite_urls), 0) > 0 END AS network_wide
FROM installs l
LEFT JOIN (
    SELECT *, coalesce([e.name FOR e IN extensions IF e.kind = 'plugin'], []) AS plugins
    FROM installs
    WHERE env = 'prod'
) p ON p.site = l.site
WHERE l.env = 'local'
