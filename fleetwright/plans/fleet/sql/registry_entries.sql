SELECT operator_id, scope, name, transport,
       coalesce(CASE WHEN transport = 'stdio-local'
                     THEN [substr(a, 8) FOR a IN args IF starts_with(a, '--path=')][1] END, '') AS path,
       coalesce(CASE transport WHEN 'stdio-local' THEN [substr(a, 7) FOR a IN args IF starts_with(a, '--url=')][1]
                               WHEN 'http-proxy' THEN api_url END, '') AS url
FROM {{registry_servers}}
WHERE is_entry
