WITH responses AS {{api_responses}},
compared AS (
    SELECT c.check_id, standard.key AS setting_id, c.zone_name, s.setting_value AS actual, standard.value AS expected
    FROM (SELECT *, unnest({{standard_settings}}) AS standard FROM responses WHERE step = 'settings') c
    LEFT JOIN {{captured_settings}} s ON s.check_id = c.check_id AND s.setting_id = standard.key
    UNION ALL
    SELECT c.check_id, 'tiered_caching', c.zone_name, coalesce(t.result ->> 'value', 'unknown'), 'on'
    FROM responses c LEFT JOIN responses t ON t.check_id = c.check_id AND t.step = 'tiered'
    WHERE c.step = 'settings'
)
SELECT *, CASE WHEN actual = expected THEN 'OK' WHEN setting_id = '0rtt' THEN 'WARN' ELSE 'FAIL' END AS verdict
FROM compared
