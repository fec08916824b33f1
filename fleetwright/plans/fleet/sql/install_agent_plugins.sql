WITH wanted AS (
    SELECT site, plugin,
           CASE WHEN len(subsite_urls) > 0 THEN 'active-network' ELSE 'active' END AS new_status,
           [e.status FOR e IN extensions IF e.kind = 'plugin' AND e.name = plugin] AS statuses
    FROM (SELECT *, unnest(['wp-system-report', 'mcp-adapter']) AS plugin FROM installs)
    WHERE env = 'local' AND reachable
)
SELECT site, plugin,
       CASE WHEN list_contains(statuses, new_status) THEN 'none'
            WHEN len(statuses) > 0 THEN 'activate'
            ELSE 'install' END AS action,
       new_status
FROM wanted
