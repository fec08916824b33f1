WITH members AS (
    SELECT operator_id, transport, name, scope,
           unnest(CASE transport WHEN 'http-proxy' THEN [coalesce(api_url, '(no WP_API_URL set)')]
                                 WHEN 'stdio-local' THEN [substr(a, 8) FOR a IN args IF starts_with(a, '--path=')]
                                 ELSE ['(unknown)'] END) AS location
    FROM {{registry_servers}}
    WHERE is_entry
)
SELECT operator_id, transport,
       row_number() OVER (PARTITION BY operator_id, transport ORDER BY name, location, scope) AS member_no,
       name, location, scope, count(*) OVER (PARTITION BY operator_id, transport) AS group_size
FROM members
