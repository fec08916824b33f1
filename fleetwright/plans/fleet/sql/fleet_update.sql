WITH entries AS (
    SELECT *,
           CASE status WHEN 'success' THEN coalesce([e FOR e IN extensions IF e.update_state = 'available'], [])
                       WHEN 'failed' THEN [] END AS pending
    FROM {{located_entries}}
)
SELECT operator_id, scope, name, status,
       len(list_distinct([e.name FOR e IN pending IF e.kind = 'plugin'])) AS plugin_updates,
       len(list_distinct([e.name FOR e IN pending IF e.kind = 'theme'])) AS theme_updates,
       len([e FOR e IN pending IF e.kind = 'core']) > 0 AS core_update,
       CASE WHEN transport = 'http-proxy' THEN ['remote site — not implemented in v1']
            WHEN transport <> 'stdio-local' THEN ['unknown transport: ' || transport]
            WHEN status = 'skipped' THEN ['path not found: ' || path]
            WHEN status = 'failed' THEN ['plugin update failed', 'theme update failed']
            ELSE [] END AS errors
FROM entries
