-- The first element per id of each successful settings response, with its value as text.
SELECT check_id, zone_name, captured_at, s.value ->> 'id' AS setting_id, s.value ->> 'editable' AS editable,
       CASE WHEN json_type(s.value, '$.value') = 'OBJECT'
            THEN 'css=' || coalesce(s.value ->> '$.value.css', 'null')
                 || ' html=' || coalesce(s.value ->> '$.value.html', 'null')
                 || ' js=' || coalesce(s.value ->> '$.value.js', 'null')
            ELSE s.value ->> 'value' END AS setting_value
FROM {{api_responses}}, json_each(result) s
WHERE step = 'settings' AND setting_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY check_id, setting_id ORDER BY try_cast(s.key AS INT)) = 1
