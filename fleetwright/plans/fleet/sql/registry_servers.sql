-- Every server of every scope, with its transport.
WITH readable AS {{readable_registries}},
scopes AS (
    SELECT operator_id, 'user' AS scope, document -> 'mcpServers' AS servers FROM readable
    UNION ALL
    SELECT operator_id, 'project:' || p.key, p.value -> 'mcpServers'
    FROM readable, json_each(document -> 'projects') p
    WHERE p.key IS NOT NULL
), servers AS (
    SELECT operator_id, scope, s.key AS name, s.value ->> 'command' AS command, s.value ->> 'type' AS kind,
           s.value ->> '$.args[*]' AS args, s.value ->> '$.env.WP_API_URL' AS api_url
    FROM scopes, json_each(servers) s
    WHERE s.key IS NOT NULL
)
SELECT operator_id, scope, name, args, api_url, starts_with(name, 'wordpress-') AS is_entry,
       CASE WHEN command = 'npx' AND len([a FOR a IN args IF contains(a, 'mcp-wordpress-remote')]) > 0 THEN 'http-proxy'
            WHEN command = 'wp' THEN 'stdio-local'
            ELSE coalesce(kind, 'unknown') END AS transport
FROM servers
