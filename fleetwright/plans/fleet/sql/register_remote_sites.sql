WITH requests AS (
    SELECT site, env, operator_id, 'wordpress-' || site || if(env = 'prod', '-live', '-staging') AS name,
           CASE WHEN contains(remote_url, '/wp-json/mcp/') THEN remote_url
                WHEN remote_url <> ''
                THEN regexp_replace(remote_url, '/$', '') || '/wp-json/mcp/mcp-adapter-default-server' END AS endpoint
    FROM installs
    WHERE env IN ('prod', 'stage')
)
SELECT *,
       CASE WHEN endpoint IS NULL THEN 'no_url'
            WHEN operator_id NOT IN (SELECT operator_id FROM {{readable_registries}}) THEN 'unreadable'
            WHEN EXISTS (SELECT 1 FROM {{registry_servers}} s
                         WHERE s.operator_id = r.operator_id AND s.name = r.name) THEN 'exists'
            ELSE 'added' END AS outcome
FROM requests r
