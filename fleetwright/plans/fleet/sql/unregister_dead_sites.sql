WITH entries AS (
    SELECT operator_id, name, transport = 'stdio-local' AND site IS NULL AS dead FROM {{located_entries}}
)
SELECT operator_id, operator_id IN (SELECT operator_id FROM {{readable_registries}}) AS readable,
       coalesce(list(name ORDER BY name) FILTER (dead), []) AS removed,
       count(*) FILTER (NOT dead) AS entries_left,
       (SELECT count(*) FROM {{registry_servers}} s
        WHERE s.operator_id = r.operator_id AND NOT is_entry) AS other_servers
FROM registries r LEFT JOIN entries USING (operator_id)
GROUP BY operator_id
