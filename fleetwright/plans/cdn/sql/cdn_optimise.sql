WITH latest AS (
    SELECT zone_name, first(check_id ORDER BY captured_at DESC, check_id DESC) AS check_id
    FROM {{api_responses}}
    WHERE step = 'settings' AND ok AND zone_name IS NOT NULL
    GROUP BY zone_name
), targets AS (
    SELECT zone_name, standard.key AS setting_id, standard.value AS target
    FROM (SELECT zone_name, unnest({{standard_settings}}) AS standard FROM latest)
), decided AS (
    SELECT zone_name, setting_id, setting_value AS old_value, target,
           CASE WHEN target IS NULL THEN 'untouched'
                WHEN check_id IS NULL THEN 'inserted'
                WHEN setting_value = target THEN 'unchanged'
                WHEN editable = 'false' THEN 'refused'
                ELSE 'updated' END AS action
    FROM (SELECT * FROM {{captured_settings}} SEMI JOIN latest USING (check_id))
    FULL JOIN targets USING (zone_name, setting_id)
)
SELECT zone_name, setting_id, old_value, if(action IN ('inserted', 'updated'), target, old_value) AS new_value, action
FROM decided
