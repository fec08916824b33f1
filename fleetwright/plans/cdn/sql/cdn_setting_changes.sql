WITH steps AS (
    SELECT check_id, zone_name, captured_at,
           lag(check_id) OVER (PARTITION BY zone_name ORDER BY captured_at, check_id) AS previous
    FROM {{api_responses}}
    WHERE step = 'settings' AND ok AND zone_name IS NOT NULL
    QUALIFY previous IS NOT NULL
)
SELECT c.check_id, setting_id, c.zone_name, c.captured_at AS changed_at,
       max(setting_value) FILTER (s.check_id = c.previous) AS old_value,
       max(setting_value) FILTER (s.check_id = c.check_id) AS new_value
FROM (SELECT *, unnest([previous, check_id]) AS compared FROM steps) c
JOIN {{captured_settings}} s ON s.check_id = c.compared
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
